"""Mask-only run: select, mask, pin and flag, removing no rows.

The run writes the changed tables and the keep set to a separate target and
counts, while writing, the rows in, out, masked and flagged per table. Only
those counts come back to the driver; the report is written last.

The output is **not de-identified**: masking touches only the columns the
policy names and only the representatives' rows, and everyone outside the
keep set keeps their real details (they are only flagged as expired).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carveout.functions.frames import literal_frame
from carveout.operators import masking as mk
from carveout.operators.free_text import known_values, mask_text
from carveout.plans.extract import Selection, run_selection
from carveout.policy import Policy
from carveout.sources.database import Database, refuse_overlap, run_concurrently, table_sizes
from carveout.sources.scratch import Scratch

MASK_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_in", LongType(), False),
        StructField("rows_out", LongType(), False),
        StructField("rows_masked", LongType(), False),
        StructField("rows_flagged", LongType(), False),
    ]
)


@dataclass
class MaskedDatabase:
    """Masked tables (with marker columns), the selection and the mask ids."""

    tables: dict[str, DataFrame]
    selection: Selection
    ids: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.tables[name].drop(mk.MATCHED, mk.FLAGGED)


def require_mask_targets(db: Database, policy: Policy) -> None:
    """Fail, before anything is written, when a table to be masked is missing."""
    missing = sorted(t for t in policy.mask_targets() if t not in db)
    if missing:
        raise KeyError(f"mask targets {missing} are not in the extract; restrict the policy to leave them out")


def text_values(db: Database, policy: Policy, ids: DataFrame, scratch: Scratch) -> DataFrame:
    """Representatives' original values and their replacements, written once for every text column."""
    rule = next(m for m in policy.masks if m.table.lower() == policy.root_table.lower())
    return scratch.materialize(known_values(db[policy.root_table], ids, rule), "text_values")


def mask_tables(db: Database, policy: Policy, selection: Selection, scratch: Scratch) -> MaskedDatabase:
    """Mask every mask target, then the free text that the policy names, and flag the root table.

    Tables keep marker columns (:data:`masking.MATCHED`,
    :data:`masking.FLAGGED`) so that a writer can count them in passing.
    """
    require_mask_targets(db, policy)
    ids = mk.identities(selection.reps)
    out = {}
    for rule in policy.masks:
        masked = mk.mask_with_marker(db[rule.table], ids, rule)
        if rule.table.lower() == policy.root_table.lower():
            masked = mk.flag_with_marker(masked, selection.keep, policy)
        else:
            masked = masked.withColumn(mk.FLAGGED, F.lit(False))
        out[db.stored_name(rule.table)] = masked
    if policy.root_table in db and not any(t.lower() == policy.root_table.lower() for t in out):
        flagged = mk.flag_with_marker(db[policy.root_table], selection.keep, policy)
        out[db.stored_name(policy.root_table)] = flagged.withColumn(mk.MATCHED, F.lit(False))
    texts = [rule for rule in policy.texts if rule.table in db]
    known = text_values(db, policy, ids, scratch) if texts else None
    for rule in texts:
        name = db.stored_name(rule.table)
        before = out.get(name, db[name].withColumns({mk.MATCHED: F.lit(False), mk.FLAGGED: F.lit(False)}))
        changed = mask_text(before.withColumnRenamed(mk.MATCHED, "_before"), known, rule)
        out[name] = changed.withColumn(mk.MATCHED, F.col(mk.MATCHED) | F.col("_before")).drop("_before")
    return MaskedDatabase(out, selection, ids)


def write_counted(df: DataFrame, path: str, name: str) -> dict:
    """Write ``df`` (with marker columns) and return its counts.

    Rows out, masked and flagged are observed during the write job itself,
    so the written table is never scanned again to count it.
    """
    obs_out = Observation(f"out_{name}_{uuid.uuid4().hex[:8]}")
    counted = df.observe(
        obs_out,
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col(mk.MATCHED)).alias("rows_masked"),
        F.count_if(F.col(mk.FLAGGED)).alias("rows_flagged"),
    )
    counted.drop(mk.MATCHED, mk.FLAGGED).write.mode("errorifexists").parquet(path)
    got = obs_out.get
    return {
        "table_name": name,
        "rows_out": int(got["rows_out"]),
        "rows_masked": int(got["rows_masked"]),
        "rows_flagged": int(got["rows_flagged"]),
    }


def mask_database(db: Database, policy: Policy, target: str, scratch: Scratch | None = None) -> DataFrame:
    """Run the mask-only job into ``target`` and return its report.

    Writes every table to ``target/<table>``, masked or unchanged, the keep set
    to ``target/_keep_set``, and last the report on the changed tables to
    ``target/_mask_report``.
    """
    spark = db.spark
    if db.location is not None:
        refuse_overlap(spark, db.location, target)
    require_mask_targets(db, policy)
    scratch = scratch or Scratch(spark)
    selection = run_selection(db, policy, scratch)
    masked = mask_tables(db, policy, selection, scratch)
    rows_in = {name: r["n"] for name, r in db_counts(db, list(masked.tables)).items()}

    def write(name: str, df: DataFrame):
        return lambda: write_counted(df, f"{target.rstrip('/')}/{name}", name)

    def copy(name: str):
        return lambda: db[name].write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}")

    tasks = {name: write(name, df) for name, df in masked.tables.items()}
    changed = {name.lower() for name in masked.tables}
    tasks |= {name: copy(name) for name in db if name.lower() not in changed}
    tasks["_keep_set"] = lambda: selection.keep.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/_keep_set")
    results = run_concurrently(tasks)
    report = [dict(results[name], rows_in=rows_in[name]) for name in masked.tables]
    rep = literal_frame(
        spark,
        [(r["table_name"], r["rows_in"], r["rows_out"], r["rows_masked"], r["rows_flagged"]) for r in report],
        MASK_REPORT_SCHEMA,
    )
    rep.coalesce(1).write.mode("errorifexists").parquet(f"{target.rstrip('/')}/_mask_report")
    return spark.read.parquet(f"{target.rstrip('/')}/_mask_report")


def db_counts(db: Database, names: list[str]) -> dict[str, dict]:
    """Row counts of several tables in one job."""
    rows = table_sizes(db, names).collect()
    return {r["table_name"]: {"n": int(r["row_count"]), "columns": int(r["column_count"])} for r in rows}
