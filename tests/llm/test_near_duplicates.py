"""Near duplicates against all pairs of shingle sets, and components against a search."""

import random
import re

from carveout.llm import near_duplicates as near
from carveout.llm.components import connected_components
from carveout.sources.scratch import Scratch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def closed(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def brute(rows):
    sets = {i: shingles(text) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = closed(sets, links)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def corpus():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(8)]
    rows = []
    for i in range(240):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 4, 6, 12])):
            words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        rows.append((900 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two WORDS"), (6, "two words more"), (7, "long " * 50_000), (8, "long " * 50_000 + "end")]
    return rows


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_components_equal_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in rows], "doc_id long, text string, component int")
    want = brute(rows)
    assert result(near.near_duplicates(docs, Scratch(spark))) == want
    monkeypatch.setattr(near, "PART_DOCUMENTS", 12)  # clusters in many parts
    assert result(near.near_duplicates(docs, Scratch(spark))) == want
    kept = near.drop_near_duplicates(docs, Scratch(spark))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], "doc_id int, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near.near_duplicates(docs, Scratch(spark)).collect())
    assert got == [("3", "3", True), ("3", "3", True), ("9", "3", False), ("None", "None", True)]
    assert near.near_duplicates(docs.limit(0), Scratch(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark), "test").collect()
    root = closed({n for link in links for n in link}, links)
    assert {r.node: r.component for r in got} == {n: r for n, r in root.items() if n != r}


def test_links_from_the_given_percentage(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    changed = [*words[:50], "x", *words[51:70], "y", *words[71:]]  # 90 of them in 110
    rows = [(1, " ".join(words)), (2, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert near.drop_near_duplicates(docs, Scratch(spark)).count() == 2
    assert [r.doc_id for r in near.drop_near_duplicates(docs, Scratch(spark), link_percent=80).collect()] == [1]
