"""Toxicity: the automaton against plain edit distances, and accuracy on held-out rows."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carveout.llm import toxicity
from carveout.llm.toxicity import Lexicon, Tokens
from carveout.sources.scratch import Scratch

# Made-up terms stand for abuse in these tests.
WORDS, STEMS = ["blorg", "snork", "snorkel", "éclat", "zap"], ["vequ"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def kind(word):
    if word in WORDS or any(word.startswith(s) for s in STEMS):
        return 1
    return 2 if any(len(w) >= toxicity.FUZZY_LENGTH and distance(w, word) <= 1 for w in WORDS) else 0


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(WORDS + STEMS), st.lists(st.tuples(st.integers(0, 8), st.sampled_from(["", "s", "o", "é", "x"]), st.booleans()), max_size=2))
def test_automaton_equals_edit_distance(word, edits):
    for at, char, replace in edits:
        word = word[:at] + char + word[at + replace :]
    tokens = Tokens(pa.array([f"a {word}, b"]))
    hits, kinds = Lexicon(WORDS, STEMS).find(tokens)
    want = [(w, kind(w)) for w in (tokens.word(i) for i in range(len(tokens.row))) if kind(w)]
    assert [(tokens.word(i), k) for i, k in zip(hits, kinds)] == want


def test_quotation_is_told_from_use():
    texts = ["you are a blorg", "the “blorg” of old", "they called him blorg", "what a bloorg", None, "", "blorg " * 20_000]
    got = Lexicon(WORDS, STEMS).features(pa.array(texts, pa.string())).tolist()
    assert got == [[1, 0, 0], [0, 0, 1], [0, 0, 1], [0, 1, 0], [0, 0, 0], [0, 0, 0], [20_000, 0, 0]]


def test_held_out_accuracy_and_filter(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abdeilmnortu") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["blorg", "snorkel", "vequ" + word()])
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (900, None), (7777, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks, Scratch(spark))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    held = {r.doc_id for r in docs.where(toxicity.held_out(docs.doc_id)).collect()} & dict(labels).keys()
    right = sum((scores[i] >= 0.5) == bool(dict(labels)[i]) for i in held)
    assert len(held) > 80 and right >= 0.97 * len(held)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}
    assert scores[900] == scores[901] < 0.5


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "blorg")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"), Scratch(spark))
    assert [r.score for r in toxicity.score_documents(docs, model).collect()] == [0.5]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
