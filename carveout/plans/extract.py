"""Opening an extract folder and computing the selection once per run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import selection as sel
from carveout.policy import Policy
from carveout.sources.database import Database, scan_database
from carveout.sources.schemas import CLINIC_TABLES, declared_schema
from carveout.sources.scratch import Scratch


def open_extract(spark: SparkSession, location: str, tables: Iterable[str] | None = None, every_file: bool = False) -> Database:
    """Every table in the folder, or those named; declared ones are checked against their schema.

    ``every_file`` checks the footers of all files instead of one per table, and
    so finds columns that only some files add, retype or lack.
    """
    return scan_database(spark, location, tables, {t: declared_schema(t) for t in CLINIC_TABLES}, every_file=every_file)


@dataclass
class Selection:
    """Representatives and keep set of one run, written once together.

    Every later mask, flag and person pass reads the written copy, so the
    counting and ranking plans run exactly once however many tables use
    them.
    """

    scored: DataFrame
    top: DataFrame
    reps: DataFrame
    keep: DataFrame


def run_selection(db: Database, policy: Policy, scratch: Scratch) -> Selection:
    """Select representatives and the keep set and write both once to ``scratch``."""
    person, practice = db[policy.root_table], db[policy.tenant_table]
    scored = sel.scored_candidates(person, practice, db[policy.activity_table], policy)
    top = sel.top_per_cohort(scored)
    winners = sel.enforce_unique_key(top)
    reps = sel.assign_pseudonyms(winners, policy)
    both = sel.selection_table(reps, sel.match_test_records(person, policy), policy)
    written = scratch.materialize(both, "selection")
    reps_out = written.where(F.col("slot").isNotNull()).select(
        "practice_id", "slot", "person_id", *sel.IDENTITY_FIELDS, "encounters"
    )
    keep_out = written.select(*sel.KEEP_SET_COLUMNS)
    return Selection(scored, top, reps_out, keep_out)
