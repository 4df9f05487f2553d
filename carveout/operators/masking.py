"""Overwriting identifying fields and flagging the people who are not kept.

Masking is an update through a join: rows whose key matches a representative
get the representative's fake identity, every other row passes unchanged,
and the row count, repeated rows, column order and types are kept. In Spark
this is one left join to the representatives followed by one projection.

The representatives hold at most one row per practice and slot and are read
from a written file, so the planner knows their size and broadcasts them when
they are small; the masked table itself is not shuffled then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import key_norm, name_norm
from carveout.operators.selection import IDENTITY_FIELDS
from carveout.policy import Field, MaskRule, Policy

MATCHED = "_masked"
FLAGGED = "_flagged"


def identities(reps: DataFrame) -> DataFrame:
    """Representatives keyed by the normalized person key, identity fields prefixed."""
    return reps.select(
        key_norm("person_id").alias("_mk"),
        *[F.col(f).alias(f"_id_{f}") for f in IDENTITY_FIELDS],
    )


def template_value(parts: tuple[str | Field, ...]) -> Column:
    """A mask template as a column over the prefixed identity fields."""
    cols = []
    for part in parts:
        if isinstance(part, Field):
            c = F.col(f"_id_{part.name}")
            cols.append(F.upper(c) if part.upper else c)
        else:
            cols.append(F.lit(part))
    return cols[0] if len(cols) == 1 else F.concat(*cols)


def mask_with_marker(df: DataFrame, ids: DataFrame, rule: MaskRule) -> DataFrame:
    """``df`` masked by ``rule``, plus a boolean column marking matched rows.

    A NULL key never matches. ``ids`` must be unique by ``_mk`` (the
    representatives are), so no row is duplicated.
    """
    right = ids.withColumn("_hit", F.lit(True))
    joined = df.join(right, key_norm(df[rule.key]) == right["_mk"], "left")
    hit = F.col("_hit").isNotNull()
    assigned = dict(rule.assignments)
    types = dict(df.dtypes)
    missing = set(assigned) - {c.lower() for c in df.columns}
    if missing:
        raise KeyError(f"table {rule.table!r} lacks mask columns {sorted(missing)}")
    by_lower = {k.lower(): v for k, v in assigned.items()}
    out = []
    for c in df.columns:
        if c.lower() in by_lower:
            out.append(F.when(hit, template_value(by_lower[c.lower()])).otherwise(F.col(c)).cast(types[c]).alias(c))
        else:
            out.append(df[c])
    return joined.select(*out, hit.alias(MATCHED))


def mask_table(df: DataFrame, ids: DataFrame, rule: MaskRule) -> DataFrame:
    """Apply one mask rule; the output has the input's schema and row count."""
    return mask_with_marker(df, ids, rule).drop(MATCHED)


def flag_with_marker(person: DataFrame, keep: DataFrame, policy: Policy) -> DataFrame:
    """``person`` with everyone outside the keep set flagged, plus a marker.

    A row is flagged when its key is non-NULL and not in the keep set
    (ignoring case) and its flag is NULL or ``N`` (ignoring case and
    trailing blanks). Both columns test the old flag. The keep set has no
    size bound, so the join is left to the planner, which broadcasts it only
    when its written size is small.
    """
    keys = keep.select(key_norm("person_id").alias("_fk")).distinct().withColumn("_kept", F.lit(True))
    key = person[policy.root_key]
    joined = person.join(keys, key_norm(key) == keys["_fk"], "left")
    old = F.col(policy.flag_column)
    flag = key.isNotNull() & F.col("_kept").isNull() & (old.isNull() | (name_norm(old) == F.lit("n")))
    out = []
    for c in person.columns:
        if c == policy.flag_column:
            out.append(F.when(flag, F.lit(policy.flag_value)).otherwise(old).alias(c))
        elif c == policy.flag_date_column:
            out.append(F.when(flag, F.lit(policy.flag_date_value)).otherwise(F.col(c)).alias(c))
        else:
            out.append(person[c])
    return joined.select(*out, flag.alias(FLAGGED))


def flag_unkept(person: DataFrame, keep: DataFrame, policy: Policy) -> DataFrame:
    """``person`` with everyone outside the keep set flagged (see :func:`flag_with_marker`)."""
    return flag_with_marker(person, keep, policy).drop(FLAGGED)


def null_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Clear the named columns in every row, keeping their types and order."""
    lower = {c.lower() for c in columns}
    types = dict(df.dtypes)
    return df.select(*[F.lit(None).cast(types[c]).alias(c) if c.lower() in lower else F.col(c) for c in df.columns])


def mask_consistency(
    before: DataFrame, after: DataFrame, ids: DataFrame, rule: MaskRule, row_key: str, table_name: str
) -> DataFrame:
    """Check a written masked table against its input and the representatives.

    One row: ``rows_masked`` (input rows whose key matches a representative)
    and ``rows_wrong``: rows that differ from the masked input in any column,
    and rows on one side only. ``row_key`` must be unique. Only the key and a
    hash of each row are shuffled.
    """
    columns = [*before.columns, *[F.col(c).isNull() for c in before.columns]]

    def rows(df: DataFrame, side: int, hit: Column) -> DataFrame:
        return df.select(F.col(row_key).alias("k"), F.xxhash64(*columns).alias("h"), F.lit(side).alias("side"), hit.alias("hit"))

    both = rows(mask_with_marker(before, ids, rule), 1, F.col(MATCHED)).unionByName(rows(after, -1, F.lit(False)))
    pairs = both.groupBy("k").agg(F.count_if("hit").alias("masked"), ((F.sum("side") != 0) | (F.min("h") != F.max("h"))).alias("wrong"))
    return pairs.agg(F.coalesce(F.sum("masked"), F.lit(0)).alias("rows_masked"), F.count_if("wrong").alias("rows_wrong")).select(
        F.lit(table_name).alias("table_name"), "rows_masked", "rows_wrong"
    )
