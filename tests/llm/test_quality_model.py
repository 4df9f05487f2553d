"""Ordinal quality model: held-out accuracy on made-up grades, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from carveout.llm import quality_model as quality


def text_of(grade, rng):
    word = lambda: "".join(rng.choice("abdeilmnortu") for _ in range(rng.randrange(2, 8)))
    words = [word() for _ in range(rng.randrange(20, 80))]
    if grade < 2:
        words[:: 4 if grade else 1] = [w.upper() + "!!" for w in words[:: 4 if grade else 1]]
    return " ".join(words)


def test_held_out_grades_and_selection(spark):
    rng = random.Random(4)
    rows = [(i, text_of(i % 3, rng), "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", "x")], "doc_id long, text string, tails string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(450)] + [(1000, None), (5555, 2)], "doc_id long, grade int")
    model = quality.fit(docs, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in quality.grade_documents(docs, model).collect()}
    right = sum(sum(t >= 0.5 for t in got[i].tails) == i % 3 for i in range(450, 900))
    assert right >= 0.95 * 450
    assert all(a >= b for r in got.values() for a, b in zip(r.tails, r.tails[1:]))
    assert got[1000].expected_grade == got[1001].expected_grade
    kept = quality.select_documents(docs, model, grade=2)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.tails[1] >= 0.5}


def test_features_do_not_cross_texts():
    texts = ["ab cd", None, "", "x" * 300_000, "ef gh"]
    together = quality.features(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert np.allclose(together[i], quality.features(pa.array([text], pa.string()))[0])


def test_no_ratings_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert [r.tails for r in quality.grade_documents(docs, model).collect()] == [[0.5]]
    assert quality.grade_documents(docs.limit(0), model).count() == 0
