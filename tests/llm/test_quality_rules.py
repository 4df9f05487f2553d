"""Quality rules: exact counts against plain Python, and line verdicts on small texts."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from carveout.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "This line is a plain sentence with enough words in it to pass."


def brute(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated), failed


parts = st.lists(st.sampled_from(["a", "b", "né", "世", "#", "|x", " ", "  ", "\n", "\n\n", "\r", "\x00", "c!", " "]), max_size=80)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), parts.map("".join)), min_size=1, max_size=6))
def test_counts_equal_brute_force(texts):
    v = rules.Verdicts(pa.array(texts, pa.string()), rules.Limits())
    got = list(zip(v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words, v.base_failed))
    assert got == [brute(t) for t in texts]


def test_line_rules_and_cleaning(spark):
    other = "Another sentence follows here, and it is also long enough."
    bad = ["Home | News | Sport | About | More", "THIS IS ALL IN CAPITAL LETTERS, REALLY.", "words without any end punctuation here", "WOW!! so!! good!!", "Please accept cookies to go on.", "### *** $$$"]
    rows = [(i, f"{GOOD}\n{line}\n{other}", "x") for i, line in enumerate(bad)]
    rows += [(20, "\n".join(bad), "x"), (21, None, None), (22, "", "x"), (23, f"{GOOD}\n{other}\n{GOOD[:4]}", "x"), (23, f"{GOOD}\n{other}\n{GOOD[:4]}", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    verdicts = {r.doc_id: r for r in rules.judge_documents(docs).collect()}
    assert all(verdicts[i].n_failed_lines == 1 and verdicts[i].kept for i in range(len(bad)))
    assert not any(verdicts[i].kept for i in (20, 21, 22)) and verdicts[21].base_failed
    cleaned = rules.clean_documents(docs)
    assert cleaned.schema == docs.schema
    got = [(r.doc_id, r.text) for r in cleaned.orderBy("doc_id").collect()]
    assert got == [(i, f"{GOOD}\n{other}") for i in range(len(bad))] + [(23, rows[-1][1])] * 2


def test_no_rows(spark):
    assert rules.judge_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
