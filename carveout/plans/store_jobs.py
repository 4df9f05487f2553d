"""Jobs that read, write and rewrite whole extracts, and the full strip run.

Outputs go to fresh folders under the cluster's checkpoint folder; each job
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators import estimate as est
from carveout.operators import subset as sb
from carveout.plans.catalog_jobs import DEFAULT_AS_OF
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract, run_selection
from carveout.plans.strip_run import strip_database as run_strip
from carveout.plans.strip_run import plan_strip, subset_table_tests
from carveout.plans.subset_jobs import CLINIC_EDGES
from carveout.sources import database as dbs
from carveout.sources.schemas import CLINIC_TABLES
from carveout.sources.scratch import Scratch


def scan_database(spark: SparkSession, location: str) -> DataFrame:
    """Every extract table checked against its declaration, with its size."""
    db = open_extract(spark, location, CLINIC_TABLES, every_file=True)
    return dbs.table_sizes(db, [t for t in CLINIC_TABLES if t in db])


def snapshot_table(spark: SparkSession, location: str) -> DataFrame:
    """The keep set stored once at a new location and read back."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("practice", "person", "patient_encounter"))
    scratch = Scratch(spark)
    keep = run_selection(db, policy, scratch).keep
    return dbs.snapshot_table(spark, keep, scratch.table_path("keep_set_snapshot"))


def write_database(spark: SparkSession, location: str) -> DataFrame:
    """Every extract table copied unchanged to a separate target; sizes read back."""
    db = open_extract(spark, location, CLINIC_TABLES)
    written = dbs.write_database(db, Scratch(spark).table_path("copy"), [t for t in CLINIC_TABLES if t in db])
    return dbs.table_sizes(written)


def compact_table(spark: SparkSession, location: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The encounter table rewritten into few files of similar size."""
    db = open_extract(spark, location, ("patient_encounter",))
    return dbs.compact_table(spark, db["patient_encounter"], Scratch(spark).table_path("compacted"), target_file_bytes)


def strip_database(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The full strip run into a fresh target; returns its report."""
    db = open_extract(spark, location, CLINIC_TABLES)
    scratch = Scratch(spark)
    return run_strip(db, clinic_policy().restricted_to(set(db)), scratch.table_path("stripped"), as_of, scratch)


def strip_target_orphans(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strip into a fresh target, then count NULL and dangling keys there.

    Relationships the passes test come out clean; the others (such as the
    encounter keys of tables the encounter pass skips because they carry a
    person key) show what a test copy still points at.
    """
    db = open_extract(spark, location, CLINIC_TABLES)
    scratch = Scratch(spark)
    target = scratch.table_path("stripped")
    run_strip(db, clinic_policy().restricted_to(set(db)), target, as_of, scratch).collect()
    written = dbs.scan_database(spark, target, {e.child for e in CLINIC_EDGES} | {e.parent for e in CLINIC_EDGES})
    return sb.referential_orphans({n: written[n] for n in written}, CLINIC_EDGES)


def kept_rows_by_practice(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows a strip run keeps per practice, for every table with a practice key.

    Uses the strip plan without writing the tables: each planned table is
    grouped by its practice key (trailing blanks ignored) with a partial
    count per task, all in one job.
    """
    policy = clinic_policy()
    db = open_extract(spark, location, CLINIC_TABLES)
    scratch = Scratch(spark)
    plan = plan_strip(db, policy.restricted_to(set(db)), as_of, scratch)
    key = policy.tenant_key
    parts = [
        tp.df.groupBy(F.rtrim(F.col(key)).alias("practice_id"))
        .agg(F.count(F.lit(1)).alias("rows_out"))
        .select(F.lit(name).alias("table_name"), "practice_id", "rows_out")
        for name, tp in plan.tables.items()
        if key in tp.df.columns and name.lower() != policy.tenant_table.lower() and tp.action == "subset"
    ]
    return reduce(DataFrame.unionByName, parts)


def estimate_kept_rows(spark: SparkSession, location: str, fraction: float = 0.1) -> DataFrame:
    """Rough surviving rows per table a strip run cuts, from sampled keys."""
    policy = clinic_policy()
    db = open_extract(spark, location, CLINIC_TABLES)
    tests = subset_table_tests(db, policy)
    keep = run_selection(db, policy, Scratch(spark)).keep
    return est.estimate_kept_rows(
        {n: db[n] for n in tests},
        tests,
        sb.parent_keys(keep, "person_id"),
        policy,
        fraction=fraction,
        exact=(policy.root_table,),
    )
