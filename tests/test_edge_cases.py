"""Hand-sized inputs for the selection rules' corner cases.

All persons, names and dates below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carveout.operators import selection as sel
from carveout.plans.clinic import clinic_policy

# person_id, practice_id, sex, date_of_birth, last_name, encounters
PEOPLE = [
    ("P01", "0001", "M", "20080825", "Ames", 5),
    ("P02", "0001", "M", "20070101", "Bell", 3),
    ("P03", "0001", "F", "20080825", "Cruz", 2),
    ("P04", "0001", "F", "20200101", "Diaz", 4),
    ("P05", "0001", "M", "19900815", "Egan", 2),
    ("P06", "0001", "M", "19441101", "Ford", 2),
    ("P07", "0001", "F", "19900816", "Gray", 9),
    ("P08", "0001", "F", "19300101", "Hale", 0),
    ("P09", "0001", "U", "19700101", "TESTTold", 0),
    ("P10", "0009", "M", "19700101", "Ives", 7),
    ("P11", "0001", "f ", "19500101", "Judd", 1),
    ("P12", "0001", "M", None, "Kerr", 8),
    ("P13", "0001 ", "M", "19650230", "Lowe", 6),
]


@pytest.fixture(scope="module")
def tables(spark):
    person = spark.createDataFrame(
        [(p, pr, s, d, ln, "First") for p, pr, s, d, ln, _ in PEOPLE],
        "person_id string, practice_id string, sex string, date_of_birth string, last_name string, first_name string",
    )
    practice = spark.createDataFrame([("0001",)], "practice_id string")
    enc = spark.createDataFrame(
        [(f"E{p}{i}", p if i % 2 else p.lower()) for p, *_, n in PEOPLE for i in range(n)],
        "enc_id string, person_id string",
    )
    return person, practice, enc


def test_representatives(spark, tables):
    person, practice, enc = tables
    reps = sel.select_representatives(person, practice, enc, clinic_policy())
    got = {r.person_id: (r.slot, r.last_name, r.first_name, r.ssn, r.address1, r.phone, r.sex, r.encounters) for r in reps.collect()}
    assert got == {
        "P01": (1, "TesttA", "NewbornMale", "111220001", "111 Test Street", "2220001", "M", 5),
        "P04": (2, "TesttB", "NewbornFemale", "111220002", "222 Test Street", "2220002", "F", 4),
        "P03": (4, "TesttD", "InfantFemale", "111220004", "444 Test Street", "2220004", "F", 2),
        "P05": (9, "TesttX", "AdultMale", "111220009", "999 Test Street", "2220009", "M", 2),
        "P11": (10, "TesttX", "AdultFemale", "111220010", "101010 Test Street", "2220010", "F", 1),
    }


def test_overlap_winner_keeps_lower_slot(spark, tables):
    person, practice, enc = tables
    policy = clinic_policy()
    top = sel.top_per_cohort(sel.scored_candidates(person, practice, enc, policy))
    by_slot = {r.slot: r.person_id for r in top.collect()}
    assert by_slot[1] == "P01" and by_slot[3] == "P01"
    unique = {r.slot: r.person_id for r in sel.enforce_unique_key(top).collect()}
    assert 3 not in unique


def test_keep_set_pins_test_records_unmasked(spark, tables):
    person, practice, enc = tables
    policy = clinic_policy()
    reps = sel.select_representatives(person, practice, enc, policy)
    keep = sel.build_keep_set(reps, sel.match_test_records(person, policy), policy)
    pinned = [r for r in keep.collect() if r.person_id == "P09"]
    assert len(pinned) == 1
    assert (pinned[0].last_name, pinned[0].ssn, pinned[0].encounters) == ("TESTTold", "", 0)
    assert keep.count() == 6


def test_unfilled_slot_reasons(spark, tables):
    person, practice, enc = tables
    policy = clinic_policy()
    scored = sel.scored_candidates(person, practice, enc, policy)
    top = sel.top_per_cohort(scored)
    reps = sel.select_representatives(person, practice, enc, policy)
    cov = sel.cohort_coverage(person, practice, enc, policy)
    reasons = {r.slot: r.reason for r in sel.unfilled_slots(cov, top, reps, practice, policy).collect()}
    assert reasons[3] == "taken"
    assert reasons[12] == "no_activity"
    assert reasons[11] == "no_candidate"
    assert set(reasons) == {3, 5, 6, 7, 8, 11, 12}


def test_tie_audit_and_top_k(spark, tables):
    person, practice, enc = tables
    scored = sel.scored_candidates(person, practice, enc, clinic_policy())
    ties = {r.slot: (r.encounters, r.tied, r.person_id) for r in sel.slot_tie_audit(scored).collect()}
    assert ties == {9: (2, 2, "P05")}
    ranks = [(r.rank, r.person_id) for r in sel.top_k_per_cohort(scored, 5).where(F.col("slot") == 9).orderBy("rank").collect()]
    assert ranks == [(1, "P05"), (2, "P06")]


def test_invalid_dates_never_fit(spark):
    policy = clinic_policy()
    df = spark.createDataFrame(
        [(d,) for d in ["", "UNKNOWN", "00000000", "19650230", "1975-03-02", "2031O101", None, " 19700101"]], "d string"
    )
    practice = spark.createDataFrame([("0001",)], "practice_id string")
    person = df.select(F.lit("P1").alias("person_id"), F.lit("0001").alias("practice_id"), F.col("d").alias("date_of_birth"), F.lit("M").alias("sex"))
    assert sel.assign_cohorts(person, practice, policy).count() == 0
