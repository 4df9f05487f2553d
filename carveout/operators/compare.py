"""Which rows of two copies of a table differ, and in which columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch


def _digest(df: DataFrame) -> Column:
    """A row's values with their lengths, so that no two different rows read the same, as 128 bits."""
    texts = [df[c].cast("string") for c in df.columns]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])))


def compare_tables(old: DataFrame, new: DataFrame, key: str, scratch: Scratch, name: str = "compared") -> DataFrame:
    """``row_key``, ``change`` and ``changed_columns`` of every key whose row is not the same in both tables.

    ``change`` is 'added' (only in ``new``), 'removed' (only in ``old``) or
    'changed'; the names of the columns that differ are joined by commas in the
    order of the table. Null equals only null, and text differs also by letter
    case and blanks. Both tables have the same columns and one row per key.

    Copies mostly agree, so only keys and digests are shuffled at first; whole
    rows are fetched only where the digests differ.
    """
    if [(f.name, f.dataType) for f in old.schema] != [(f.name, f.dataType) for f in new.schema]:
        raise ValueError(f"the tables have different columns: {old.schema.simpleString()} and {new.schema.simpleString()}")
    digests = [df.select(df[key].alias("row_key"), _digest(df).alias(side)) for side, df in (("old", old), ("new", new))]
    differ = digests[0].join(digests[1], "row_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differ = scratch.materialize(differ.select("row_key", change.alias("change")), name)

    changed = differ.where("change = 'changed'")
    rows = [df.select(df[key].alias("row_key"), F.struct(*[df[c] for c in df.columns]).alias(side)) for side, df in (("was", old), ("now", new))]
    both = changed.join(rows[0], "row_key").join(rows[1], "row_key")
    names = [F.when(~F.col("was").getField(c).eqNullSafe(F.col("now").getField(c)), c) for c in old.columns]
    both = both.select("row_key", "change", F.concat_ws(",", *names).alias("changed_columns"))
    return differ.where("change != 'changed'").withColumn("changed_columns", F.lit("")).unionByName(both)
