"""Masking jobs over an extract folder.

Representatives are computed once per job and written to the run's scratch
folder; each mask is then one broadcast join and one projection over the
target table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import masking as mk
from carveout.operators.birth_spans import coarsen_births
from carveout.operators.free_text import mask_text
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.plans.mask_run import mask_database as run_mask_database
from carveout.plans.mask_run import text_values
from carveout.policy import MaskRule, Policy
from carveout.sources.schemas import CLINIC_TABLES
from carveout.sources.scratch import Scratch

SELECTION_TABLES = ("practice", "person", "patient_encounter")


def _rule(policy: Policy, table: str) -> MaskRule:
    return next(m for m in policy.masks if m.table.lower() == table.lower())


def _selection(spark: SparkSession, location: str, extra: tuple[str, ...] = ()):
    policy = clinic_policy()
    db = open_extract(spark, location, SELECTION_TABLES + extra)
    return db, policy, run_selection(db, policy, Scratch(spark))


def mask_given_table(spark: SparkSession, location: str, df: DataFrame, table: str) -> DataFrame:
    """Mask ``df`` with the preset's rule for ``table``.

    The representatives come from the extract at ``location``; ``df`` is any
    table with the rule's columns and a person key.
    """
    _, policy, s = _selection(spark, location)
    ids = mk.identities(s.reps)
    return mk.mask_table(df, ids, _rule(policy, table))


def _mask_extract_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    extra = () if table in SELECTION_TABLES else (table,)
    db, policy, s = _selection(spark, location, extra)
    ids = mk.identities(s.reps)
    return mk.mask_table(db[table], ids, _rule(policy, table))


def mask_person(spark: SparkSession, location: str) -> DataFrame:
    """The person table with representatives' identifying fields replaced."""
    return _mask_extract_table(spark, location, "person")


def mask_free_text(spark: SparkSession, location: str) -> DataFrame:
    """Notes, event texts and messages without the real values of representatives.

    One row per row of the three tables, with the table's name and its own key.
    """
    rows = {"chart_notes": "note_id", "sig_events": "event_id", "intrf_queue": "queue_id"}
    policy, scratch = clinic_policy(free_text=True), Scratch(spark)
    db = open_extract(spark, location, (*SELECTION_TABLES, *rows))
    known = text_values(db, policy, mk.identities(run_selection(db, policy, scratch).reps), scratch)
    parts = [
        mask_text(db[rule.table], known, rule).select(F.lit(rule.table).alias("table_name"), F.col(rows[rule.table]).cast("string").alias("row_key"), F.col(rule.column).alias("text"))
        for rule in policy.texts
    ]
    return reduce(DataFrame.unionByName, parts)


def mask_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Appointments with representatives' names, address and phones replaced."""
    return _mask_extract_table(spark, location, "appointments")


def mask_claims(spark: SparkSession, location: str) -> DataFrame:
    """Claims with representatives' patient and responsible-party fields replaced."""
    return _mask_extract_table(spark, location, "claims")


def flag_unkept(spark: SparkSession, location: str) -> DataFrame:
    """The person table (unmasked) with everyone outside the keep set flagged."""
    db, policy, s = _selection(spark, location)
    return mk.flag_unkept(db["person"], s.keep, policy)


def null_columns(spark: SparkSession, location: str) -> DataFrame:
    """The person table with image references cleared."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("person",))
    cols = [c for t, c in policy.cleared_columns if t.lower() == "person"]
    return mk.null_columns(db["person"], cols)


def mask_consistency_check(spark: SparkSession, location: str) -> DataFrame:
    """Per masked table, as written: rows masked and rows that break the mask rule."""
    db, policy, s = _selection(spark, location, ("appointments", "claims"))
    ids = mk.identities(s.reps)
    parts, scratch = [], Scratch(spark)
    for table, row_key in (("person", "person_id"), ("appointments", "appt_id"), ("claims", "claim_id")):
        rule = _rule(policy, table)
        after = scratch.materialize(mk.mask_table(db[table], ids, rule), table)
        parts.append(mk.mask_consistency(db[table], after, ids, rule, row_key, table))
    return reduce(DataFrame.unionByName, parts)


def _mask_run(spark: SparkSession, location: str) -> tuple[str, DataFrame]:
    policy = clinic_policy()
    db = open_extract(spark, location, CLINIC_TABLES)
    scratch = Scratch(spark)
    target = scratch.table_path("masked")
    report = run_mask_database(db, policy.restricted_to(set(db)), target, scratch)
    return target, report


def mask_database(spark: SparkSession, location: str) -> DataFrame:
    """Mask-only run into a fresh target; returns the person table written."""
    target, _ = _mask_run(spark, location)
    return spark.read.parquet(f"{target}/person")


def strip_report(spark: SparkSession, location: str) -> DataFrame:
    """Mask-only run into a fresh target; returns its per-table report."""
    _, report = _mask_run(spark, location)
    return report



LEAST_ALIKE = 5
"""Persons who share each combination of practice, sex and birth span."""


def coarsen_birth_dates(spark: SparkSession, location: str, least: int = LEAST_ALIKE) -> DataFrame:
    """The birth span of every person, read from a written person table that has it in place of the date."""
    policy = clinic_policy()
    person = open_extract(spark, location, ("person",))["person"]
    coarse = coarsen_births(person, least, policy.tenant_key, policy.sex, policy.birth_date)
    return Scratch(spark).materialize(coarse, "person").select("person_id", "birth_from", "birth_to", "group_size")
