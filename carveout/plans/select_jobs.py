"""Selection jobs over an extract folder.

Each job takes a Spark session and the folder holding the extract's tables
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import selection as sel
from carveout.operators.rare_cases import cover_cases, shown_cases
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.sources.scratch import Scratch

SELECTION_TABLES = ("practice", "person", "patient_encounter")


def _inputs(spark: SparkSession, location: str):
    policy = clinic_policy()
    db = open_extract(spark, location, SELECTION_TABLES)
    return db, policy


def filter_cohort(spark: SparkSession, location: str, practice_id: str = "0001", slot: int = 9) -> DataFrame:
    """Persons of one practice fitting one age-sex slot."""
    db, policy = _inputs(spark, location)
    return sel.filter_cohort(db["person"], db["practice"], policy, practice_id, slot)


def assign_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Every (person, slot) pair for persons of listed practices."""
    db, policy = _inputs(spark, location)
    return sel.assign_cohorts(db["person"], db["practice"], policy)


def count_activity(spark: SparkSession, location: str) -> DataFrame:
    """Encounter rows per candidate person."""
    db, policy = _inputs(spark, location)
    return sel.count_activity(db["person"], db["practice"], db["patient_encounter"], policy)


def _scored(spark: SparkSession, location: str):
    db, policy = _inputs(spark, location)
    return sel.scored_candidates(db["person"], db["practice"], db["patient_encounter"], policy), db, policy


def top_per_cohort(spark: SparkSession, location: str) -> DataFrame:
    """The top candidate per practice and slot, before uniqueness."""
    scored, _, _ = _scored(spark, location)
    return sel.top_per_cohort(scored).drop("_k")


def enforce_unique_key(spark: SparkSession, location: str) -> DataFrame:
    """Winners after keeping one slot per person."""
    scored, _, _ = _scored(spark, location)
    return sel.enforce_unique_key(sel.top_per_cohort(scored)).drop("_k")


def assign_pseudonyms(spark: SparkSession, location: str) -> DataFrame:
    """Unique winners with their slot's fake identity."""
    scored, _, policy = _scored(spark, location)
    winners = sel.enforce_unique_key(sel.top_per_cohort(scored))
    return sel.assign_pseudonyms(winners, policy)


def select_representatives(spark: SparkSession, location: str) -> DataFrame:
    """Representatives, written once to the run's scratch folder and read back."""
    db, policy = _inputs(spark, location)
    return run_selection(db, policy, Scratch(spark)).reps


def match_test_records(spark: SparkSession, location: str) -> DataFrame:
    """Existing test patients (last name starting with the pin prefix)."""
    db, policy = _inputs(spark, location)
    return sel.match_test_records(db["person"], policy)


def build_keep_set(spark: SparkSession, location: str) -> DataFrame:
    """Representatives plus pinned test patients, written once and read back."""
    db, policy = _inputs(spark, location)
    return run_selection(db, policy, Scratch(spark)).keep


def cohort_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Fitting and active persons per practice and slot."""
    db, policy = _inputs(spark, location)
    return sel.cohort_coverage(db["person"], db["practice"], db["patient_encounter"], policy)


def unfilled_slots(spark: SparkSession, location: str) -> DataFrame:
    """Practice slots without a representative, with the reason."""
    scored, db, policy = _scored(spark, location)
    top = sel.top_per_cohort(scored)
    winners = sel.enforce_unique_key(top)
    coverage = sel.cohort_coverage(db["person"], db["practice"], db["patient_encounter"], policy)
    return sel.unfilled_slots(coverage, top, winners, db["practice"], policy)


def slot_tie_audit(spark: SparkSession, location: str) -> DataFrame:
    """Slots decided by the tie-break."""
    scored, _, _ = _scored(spark, location)
    return sel.slot_tie_audit(scored)


def top_k_per_cohort(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The k most active candidates per practice and slot."""
    scored, _, _ = _scored(spark, location)
    return sel.top_k_per_cohort(scored, k)


def select_by_visit_practice(spark: SparkSession, location: str) -> DataFrame:
    """Representatives chosen among each practice's visitors, as if persons named no practice."""
    db, policy = _inputs(spark, location)
    return sel.select_representatives(db["person"].drop(policy.tenant_key), db["practice"], db["patient_encounter"], policy)


# Person key and columns of each table whose values a test copy should show.
CASES = {
    "patient_encounter": ("person_id", ("practice_id", "rendering_provider_id", "location_name", "enc_status")),
    "claims": ("person_id", ("claim_status",)),
    "transactions": ("person_id", ("tran_type",)),
    "chart_notes": ("pt_id", ("note_type",)),
}


def select_rare_cases(spark: SparkSession, location: str) -> DataFrame:
    """Few patients who together show every provider, practice, place, status and type in use."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("person", *CASES))
    person = db[policy.root_table]
    tests = sel.match_test_records(person, policy).select(policy.root_key)
    candidates = person.join(tests, policy.root_key, "left_anti").select(F.col(policy.root_key).alias("person_id"))
    return cover_cases(candidates, shown_cases(db, CASES), Scratch(spark))
