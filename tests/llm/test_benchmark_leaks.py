"""Benchmark leaks against a brute-force search of word lists."""

import re

from carveout.llm import benchmark_leaks as leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away home"),
    (2, "Kurz, aber schön"),
    (3, None),
    (4, "..."),
    (5, "quick brown fox jumps over the lazy dog and runs"),
    (None, "one two three four five six seven eight nine ten"),
    (2, "Kurz, aber schön"),
    (10, "alpha"),
]
DOCS = [
    (1, "We said: the QUICK brown-fox jumps over the lazy dog; and runs away. Alphabet", "a"),
    (2, "kurz aber schön kurz aber schön", None),
    (3, None, "b"),
    (4, "", "b"),
    (5, "One two three four five six seven eight nine ten. Alpha " * 3, "b"),
    (6, "the quick brown fox jumps over", "c"),
    (7, "the quick brown fox jumps over", "c"),
    (8, "filler " * 30_000 + "kurz aber schön", "c"),
]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text):
    own, hit, items = words(text), set(), set()
    for item, other in ITEMS:
        w = words(other)
        n = min(len(w), 10)
        parts = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i : i + n]) in parts:
                hit |= set(range(i, i + n))
                if item is not None:
                    items.add(str(item))
    return len(own), len(hit), sorted(items)


def frames(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, items string"), spark.createDataFrame(ITEMS, "item_id long, text string")


def test_hits_equal_brute_force_in_one_block_and_in_many(spark):
    docs, items = frames(spark)
    want = {i: brute(text) for i, text, _ in DOCS}
    for size in (leaks.ITEM_BYTES, 60):
        got = leaks.scan_documents(docs, items, item_bytes=size).collect()
        assert {r.doc_id: (r.n_words, sum(h.stop - h.start for h in r.hits), r["items"]) for r in got} == want


def test_removal_of_documents_and_of_passages(spark):
    docs, items = frames(spark)
    kept = leaks.drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7]
    cut = {r.doc_id: r.text for r in leaks.remove_leaks(docs, items).collect()}
    assert cut[1] == "We said: . Alphabet" and cut[2] == " " and cut[3] is None and cut[6] == DOCS[5][1]
    assert all(brute(text)[1] == 0 for text in cut.values())


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert leaks.scan_documents(docs.limit(0), items).count() == 0
    assert all(not r.hits for r in leaks.scan_documents(docs, items.limit(0)).collect())
