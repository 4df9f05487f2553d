"""Repeated passages against a dictionary of all windows."""

import hashlib
import random
import re

from carveout.llm import substring_dedup as dedup
from carveout.sources.scratch import Scratch


def brute(rows):
    first, texts = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 19):
            first.setdefault(tuple(texts[i][k : k + 20]), (i, k))
    out = {}
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - 19) if first[tuple(words[k : k + 20])] != (i, k) for j in range(20)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def corpus():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Ünd", "a\x00b", "x"]) if rng.random() < 0.3 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.randrange(15, 70))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            words += [word() for _ in range(rng.randrange(30))]
            part = rng.choice(passages)
            a = rng.randrange(10)
            words += part[a : len(part) - rng.randrange(5)]
        rows.append((1000 - i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(1, None), (2, ""), (3, "few words"), (4, rows[7][1]), (5, "same " * 300), (6, "same " * 19), (7, " ".join(f"v{i % 90}" for i in range(40_000)))]
    return rows


def test_removed_words_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ranges string")
    want = brute(rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in dedup.removed_passages(docs, Scratch(spark)).collect()}
    assert got == {i: w[:3] for i, w in want.items()}
    assert sum(w[1] for w in want.values()) > 1000
    cleaned = dedup.drop_repeats(docs.where("doc_id != 7"), Scratch(spark))
    assert cleaned.columns == docs.columns
    texts = dict(rows)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: w[3] if w[1] else texts[i] for i, w in want.items() if i != 7}


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], "doc_id int, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in dedup.removed_passages(docs, Scratch(spark)).collect())
    assert got == [("3", 0), ("3", 0), ("9", 30), ("None", 0)]
    assert dedup.removed_passages(docs.limit(0), Scratch(spark)).count() == 0
