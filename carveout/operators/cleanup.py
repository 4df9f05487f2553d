"""Emptying, seeding and purging tables, and recognising leftover copies."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carveout.functions.columns import name_norm
from carveout.functions.frames import sql_literal
from carveout.policy import BackupRule, PurgeRule, SeedRow
from carveout.sources.database import Database


def empty_table(df: DataFrame) -> DataFrame:
    """No rows, same schema. Plans as an empty relation: the table is not read."""
    return df.limit(0)


def empty_tables(db: Database, names: Iterable[str]) -> tuple[Database, list[str]]:
    """Empty every named table that the database holds.

    Returns the new database and the names it does not hold (skipped).
    """
    names = list(names)
    wanted = {x.lower() for x in names}
    tables = {n: (empty_table(db[n]) if n.lower() in wanted else db[n]) for n in db}
    skipped = [n for n in names if n not in db]
    return Database(db.spark, tables, db.location), skipped


def purge_rows(df: DataFrame, rule: PurgeRule | Column) -> DataFrame:
    """Delete rows matching a rule or a boolean predicate.

    A rule matches rows whose column contains the needle ignoring case. A row
    whose test is NULL stays, as a SQL ``DELETE`` would leave it.
    """
    if isinstance(rule, Column):
        hit = rule
    else:
        hit = F.lower(F.col(rule.column)).contains(rule.needle.lower())
    return df.where(~F.coalesce(hit, F.lit(False)))


_NOW = re.compile(r"^@now(?:\+(\d+)d)?$")


def _seed_value(value: object, as_of: dt.datetime, dtype) -> Column:
    if isinstance(value, str):
        m = _NOW.match(value)
        if m:
            ts = as_of + dt.timedelta(days=int(m.group(1) or 0))
            if isinstance(dtype, StringType):
                return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S"))
            return F.expr(sql_literal(ts)).cast(dtype)
    return F.lit(value).cast(dtype)


def seed_rows(df: DataFrame, seed: SeedRow, as_of: dt.datetime) -> DataFrame:
    """Append one literal row by column name; unnamed columns get NULL.

    ``@now`` markers resolve against ``as_of`` (fixed once per run), as a
    timestamp for timestamp columns or ``yyyy-MM-dd HH:mm:ss`` text.
    """
    values = {k.lower(): v for k, v in seed.values}

    def value(f) -> Column:
        if f.name.lower() in values:
            return _seed_value(values[f.name.lower()], as_of, f.dataType)
        return F.lit(None).cast(f.dataType)

    row = df.sparkSession.range(1).select(*[value(f).alias(f.name) for f in df.schema.fields])
    return df.unionByName(row)


def backup_name_test(rule: BackupRule, name: Column) -> Column:
    """Name test of a leftover copy on a normalized (lower, right-trimmed) name."""
    hit = F.lit(False)
    for word in rule.contains:
        hit = hit | name.contains(word.lower())
    for suffix in rule.suffixes:
        hit = hit | name.endswith(suffix.lower())
    if rule.numeric_tail:
        hit = hit | F.right(name, F.lit(rule.numeric_tail)).rlike(f"^[0-9]{{{rule.numeric_tail}}}$")
    for prefix in rule.exempt_prefixes:
        hit = hit & ~name.startswith(prefix.lower())
    return hit


def find_backup_tables(
    catalog: DataFrame, registry: DataFrame, rule: BackupRule, as_of: dt.datetime
) -> DataFrame:
    """Leftover table copies listed in the column inventory.

    A user table created before ``as_of`` (or at an unknown time) whose name
    matches the rule and that the index registry does not list. NULL names in
    the registry are ignored.
    """
    t = name_norm("table_name")
    candidates = catalog.where(
        (F.upper(F.rtrim("object_kind")) == F.lit("U"))
        & (F.col("create_date").isNull() | (F.col("create_date") < F.expr(sql_literal(as_of))))
        & backup_name_test(rule, t)
    ).select("table_schema", "table_name", t.alias("_t"))
    listed = registry.where(F.col(rule.registry_column).isNotNull()).select(
        name_norm(rule.registry_column).alias("_r")
    )
    return (
        candidates.join(listed, candidates["_t"] == listed["_r"], "left_anti")
        .select("table_schema", "table_name")
        .distinct()
    )
