"""Catalog, clean-up and input-quality jobs over an extract folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carveout.functions.columns import name_norm
from carveout.functions.frames import literal_frame
from carveout.operators import cleanup as cl
from carveout.operators import quality as qa
from carveout.operators import subset as sb
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract
from carveout.plans.strip_run import validate_inputs
from carveout.sources.database import list_tables
from carveout.sources.schemas import CLINIC_TABLES
from carveout.sources.scratch import Scratch

# Run time fixed once for every job that reads the clock.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 10, 0, 0)

# GUID key columns checked per table.
GUID_COLUMNS = ("person_id", "pt_id", "enc_id", "encid", "appt_id", "claim_id", "trans_id", "note_id", "image_id")
GUID_TABLES = (
    "person",
    "patient_encounter",
    "appointments",
    "claims",
    "transactions",
    "trans_detail",
    "chart_notes",
    "sig_events",
)


def find_backup_tables(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leftover table copies named in the column inventory."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("catalog_columns", "index_registry"))
    return cl.find_backup_tables(db["catalog_columns"], db["index_registry"], policy.backup_rule, as_of)


def find_keyed_tables(spark: SparkSession, location: str) -> DataFrame:
    """(pass, table, column) pairs the four passes cut."""
    db = open_extract(spark, location, ("catalog_columns",))
    return sb.find_keyed_tables(db["catalog_columns"], clinic_policy())


def unfiltered_keyed_tables(spark: SparkSession, location: str) -> DataFrame:
    """Key-named columns no pass cuts, with the reason."""
    db = open_extract(spark, location, ("catalog_columns",))
    return sb.unfiltered_keyed_tables(db["catalog_columns"], clinic_policy())


def purge_rows(spark: SparkSession, location: str) -> DataFrame:
    """configuration_options without e-prescribing rows."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("configuration_options",))
    rule = next(p for p in policy.purges if p.table == "configuration_options")
    return cl.purge_rows(db["configuration_options"], rule)


def project_stored_columns(spark: SparkSession, location: str) -> DataFrame:
    """Per extract table and column: whether a strip run writes it back."""
    db = open_extract(spark, location, CLINIC_TABLES)
    tables = {n: db[n] for n in CLINIC_TABLES if n in db}
    return sb.project_stored_columns(tables, db["catalog_columns"], clinic_policy()).drop("ordinal")


def empty_tables(spark: SparkSession, location: str) -> DataFrame:
    """Empty the preset's listed tables that the inventory names.

    Each present table is written empty, with its full schema, to the run's
    scratch folder and counted back; listed tables missing from the extract
    are reported as skipped.
    """
    policy = clinic_policy()
    db = open_extract(spark, location, CLINIC_TABLES)
    catalog = db["catalog_columns"]
    listed = literal_frame(spark, [(t,) for t in policy.emptied_tables], StructType.fromDDL("_t string"))
    named = (
        catalog.select("table_name", name_norm("table_name").alias("_t"))
        .join(listed, "_t", "left_semi")
        .groupBy("_t")
        .agg(F.min("table_name").alias("table_name"))
    )
    scratch = Scratch(spark)
    present = {n.lower(): path for n, path in list_tables(spark, location).items()}
    parts = []
    for row in named.collect():
        path = present.get(row["_t"])
        if path is None:
            continue
        written = scratch.materialize(cl.empty_table(spark.read.parquet(path)), f"emptied_{row['_t']}")
        parts.append(
            written.agg(F.count(F.lit(1)).alias("rows_out")).select(
                F.lit(row["_t"]).alias("_t"), F.lit(len(written.columns)).cast("int").alias("column_count"), "rows_out"
            )
        )
    report = named.select("_t", "table_name")
    if parts:
        counted = reduce(DataFrame.unionByName, parts)
        report = report.join(counted, "_t", "left")
    else:
        report = report.withColumn("column_count", F.lit(None).cast("int")).withColumn(
            "rows_out", F.lit(None).cast("bigint")
        )
    return report.select(
        "table_name",
        F.when(F.col("rows_out").isNotNull(), F.lit("emptied")).otherwise(F.lit("skipped")).alias("status"),
        "column_count",
        "rows_out",
    )


def birth_date_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Person rows whose birth date can never fit a slot, written to a quarantine table."""
    policy = clinic_policy()
    db = open_extract(spark, location, ("person",))
    return Scratch(spark).materialize(qa.birth_date_rejects(db["person"], policy), "birth_date_rejects")


def guid_case_violations(spark: SparkSession, location: str) -> DataFrame:
    """Non-canonical GUID text per table and key column."""
    db = open_extract(spark, location, GUID_TABLES)
    columns = {t: [c for c in db[t].columns if c.lower() in GUID_COLUMNS] for t in GUID_TABLES}
    return qa.guid_case_violations({t: db[t] for t in GUID_TABLES}, {t: c for t, c in columns.items() if c})


def validate_strip_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Which tables the preset needs are present, and what a missing one means."""
    return validate_inputs(spark, location, clinic_policy(), target=Scratch(spark).table_path("target"))


def seed_rows(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The prescribing settings as a strip run leaves them: one row that lets the module start.

    The emptied and seeded table is written to a fresh folder and read back.
    """
    db = open_extract(spark, location, ("surescripts_config",))
    seed = next(s for s in clinic_policy().seeds if s.table == "surescripts_config")
    emptied = cl.empty_table(db[seed.table])
    return Scratch(spark).materialize(cl.seed_rows(emptied, seed, as_of), seed.table)


def discover_key_columns(spark: SparkSession, location: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Columns whose values are keys of persons, claims, encounters or transactions.

    Finds references that a search by column name misses, and says whether a
    strip run cuts each. ``tables`` limits the search to some tables of the
    folder.
    """
    db, policy = open_extract(spark, location, tables), clinic_policy()
    parents = {r.pass_no: (r.parent_table, r.parent_key) for r in policy.key_rules}
    parents[1] = (policy.root_table, policy.root_key)
    return sb.discover_key_columns(db, db[policy.catalog_table], parents, policy)
