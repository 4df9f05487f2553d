"""Subsetting jobs against expected-result SQL, plus the properties of a cut."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from carveout.operators import subset as sb
from carveout.operators import subset_sql as S
from carveout.plans import subset_jobs as J

CASES = [
    (J.subset_encounters, S.SUBSET_ENCOUNTERS_SQL),
    (J.subset_appointments, S.SUBSET_APPOINTMENTS_SQL),
    (J.subset_claims, S.SUBSET_CLAIMS_SQL),
    (J.subset_transactions, S.SUBSET_TRANSACTIONS_SQL),
    (J.cascade_claims, S.CASCADE_CLAIMS_SQL),
    (J.cascade_transactions, S.CASCADE_TRANSACTIONS_SQL),
    (J.subset_trans_detail, S.SUBSET_TRANS_DETAIL_SQL),
    (J.cascade_encounters, S.CASCADE_ENCOUNTERS_SQL),
    (J.subset_chart_notes, S.SUBSET_CHART_NOTES_SQL),
    (J.subset_by_person, S.SUBSET_BY_PERSON_SQL),
    (J.referential_orphans, S.REFERENTIAL_ORPHANS_SQL),
    (J.cascade_to_fixed_point, S.CASCADE_TO_FIXED_POINT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_subset_matches_sql(spark, request, where, job, sql):
    location = request.getfixturevalue(where)
    assert_same_rows(job(spark, location), sql, location)


def test_semi_join_keeps_repeats_and_drops_nulls(spark):
    child = spark.createDataFrame(
        [("a", 1), ("a", 1), ("A", 2), (None, 3), ("zz", 4)], "k string, v int"
    )
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    out = sb.semi_join(child, "k", sb.parent_keys(parent, "k"))
    assert sorted(out.collect()) == sorted([("a", 1), ("a", 1), ("A", 2)])
    assert out.schema == child.schema


def test_fixed_point_on_a_chain(spark, tmp_path):
    # Three-level chain where a later cut orphans rows of an earlier child.
    keep = spark.createDataFrame([("P1",)], "person_id string")
    person = spark.createDataFrame([("P1",), ("P2",)], "person_id string")
    enc = spark.createDataFrame([("E1", "P1"), ("E2", "P2"), ("E3", None)], "enc_id string, person_id string")
    note = spark.createDataFrame([("N1", "E1"), ("N2", "E2"), ("N3", "E9"), ("N4", None)], "note_id string, encid string")
    edges = [
        sb.Edge("person", "person_id", "keep", "person_id"),
        sb.Edge("enc", "person_id", "person", "person_id"),
        sb.Edge("note", "encid", "enc", "enc_id"),
    ]
    counter = iter(range(1000))

    def materialize(df, name):
        path = str(tmp_path / f"{name}_{next(counter)}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    final, counts, rounds = sb.cut_to_fixed_point(
        {"note": note, "enc": enc, "person": person}, edges, {"keep": keep}, materialize
    )
    assert counts == {"person": 1, "enc": 1, "note": 1}
    assert [r.note_id for r in final["note"].collect()] == ["N1"]
    assert rounds >= 2
    # Every kept key has a kept parent.
    assert final["note"].join(final["enc"], F.col("encid") == F.col("enc_id"), "left_anti").count() == 0
