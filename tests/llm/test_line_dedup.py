"""Repeated lines against edit distances between all lines."""

import random

import pytest

from carveout.llm import line_dedup as dedup
from carveout.sources.scratch import Scratch


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(rows, edits):
    first = {}
    for i, text in sorted(rows):
        for k, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                first.setdefault(line, (i, k))
    near = {
        b
        for a in first
        for b in first
        if first[a] < first[b] and min(len(a), len(b)) >= dedup.SHORTEST and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits
    }
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for k, line in enumerate(lines) if not line.strip(" ") or (line not in near and first[line] == (i, k))]
        if len(kept) == len(lines):
            out[i] = text
        elif "".join(kept).strip(" "):
            out[i] = "\n".join(kept)
    return out


def corpus():
    rng = random.Random(11)
    base = ["".join(rng.choice("abc é") for _ in range(rng.choice([8, 19, 20, 21, 22, 23, 30, 47]))) for _ in range(25)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line = rng.choice(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "x", "yy", line[at]]) + line[at + rng.randrange(2) :]
            lines.append(line)
        rows.append((500 - i, "\n".join([*lines, rng.choice(["", "  ", f"own line {i}"])])))
    return [*rows, (1, None), (2, ""), (3, "\n\n"), (4, "z" * 20_000), (5, "z" * 20_001), (6, rows[0][1])]


@pytest.mark.parametrize("edits,crowd", [(1, dedup.CROWD), (1, 1), (2, dedup.CROWD)])
def test_kept_lines_equal_all_pairs(spark, monkeypatch, edits, crowd):
    monkeypatch.setattr(dedup, "CROWD", crowd)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, gone string")
    got = dedup.dedup_lines(docs, Scratch(spark), edits)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == brute([r for r in rows if r[0] not in (4, 5)], edits) | {4: "z" * 20_000}


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same line"), (3, "same line"), (3, "same line"), (9, "same line\nother")], "doc_id int, text string")
    got = sorted((str(r.doc_id), r.text) for r in dedup.dedup_lines(docs, Scratch(spark)).collect())
    assert got == [("3", "same line"), ("3", "same line"), ("9", "other"), ("None", "same line")]
    assert dedup.dedup_lines(docs.limit(0), Scratch(spark)).count() == 0


def test_only_whole_copies_keep_their_repeated_lines(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(12))
    shared, own, other, new = line(), [line() for _ in range(20)], [line() for _ in range(3)], line()
    rows = [
        (1, [shared, "first"]),
        (2, [shared, *own]),
        (3, [shared, *own, new]),  # a copy of 2 with a line added
        (4, [shared, *own[:9], *other]),  # repeats much of 2, but is no copy of it
        (5, [*own[:2], other[0], "left"]),
    ]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id int, text string")
    got = {r.doc_id: r.text.split("\n") for r in dedup.dedup_lines(docs, Scratch(spark), copies_from=0.85).collect()}
    assert got == {1: [shared, "first"], 2: own, 3: [*own, new], 4: other, 5: ["left"]}


def test_report_has_documents_without_an_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "same line"), (3, "same line"), (9, "same line\nother")], "doc_id int, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_lines, r.n_removed) for r in dedup.line_report(spark, str(tmp_path)).collect()}
    assert got == {None: (1, 0), 3: (1, 0), 9: (2, 1)}


def test_lines_that_differ_by_a_word(spark, tmp_path):
    words = [f"w{i}" for i in range(14)]
    at = lambda i, *new: " ".join([*words[:i], *new, *words[i + 1 :]])
    near = [at(i % 14, f"changed{i}") for i in range(40)] + [at(3), at(13), at(5, "w5", "added")]
    other = [at(2, "some", "other", "words"), "one two three four five", "one two three four changed"]
    rows = [(1, " ".join(words)), *[(i, f"{line}\nown {i}") for i, line in enumerate(near, 2)], *[(i, line) for i, line in enumerate(other, 100)]]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.n_removed for r in dedup.line_report(spark, str(tmp_path)).collect()}
    assert got == {i: int(2 <= i < 100) for i, _ in rows}


def test_one_changed_word_against_all_pairs(spark):
    """Lines of one template in every variant, and pairs by plain comparison."""
    rng = random.Random(2)
    base = [[rng.choice("abcdef") * 3 for _ in range(n)] for n in (9, 10, 11, 12) for _ in range(3)]
    lines = []
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], [rng.choice("xyz") * 4]])
        lines.append(" ".join(words))
    first = {line: i for i, line in reversed(list(enumerate(lines)))}

    def apart(a, b):
        a, b = sorted((a.split(" "), b.split(" ")), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    long = lambda line: len(line.split(" ")) >= dedup.LEAST_WORDS
    near = lambda a, b: distance(a, b) <= 1 or (long(a) and long(b) and apart(a, b))
    want = {i for i, line in enumerate(lines) if first[line] < i or any(first[other] < i and near(other, line) for other in first if other != line)}
    texts = spark.createDataFrame(list(enumerate(lines)), "id int, text string")
    got = dedup.repeated_lines(texts, Scratch(spark), words=True).collect()
    assert {r.id for r in got} == want


def test_very_long_lines_take_linear_time(spark):
    """Texts on one line each: equal but for a word, but for a character, and unlike."""
    words = [f"w{i}" for i in range(100_000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:70_000], "other", *words[70_001:]])), (3, " ".join(words[:-1])), (4, " ".join(reversed(words))), (5, "z" * 300_000), (6, "z" * 299_999)]
    texts = spark.createDataFrame(rows, "id int, text string")
    assert {r.id for r in dedup.repeated_lines(texts, Scratch(spark), words=True).collect()} == {2, 3, 6}
