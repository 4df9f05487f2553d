"""Real identities that remain in a stripped copy.

Masking covers listed columns only. This audit looks in every text column of
the written tables for the original values of the person each row belongs to.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import key_norm
from carveout.policy import Policy

FIELDS = ("last_name", "first_name", "ssn", "address_line_1", "home_phone", "day_phone", "alt_phone", "email_address")
OWNER_KEYS = ("person_id", "pt_id")


def residual_identity(written: Mapping[str, DataFrame], person: DataFrame, policy: Policy) -> DataFrame:
    """Rows and persons per table, column and identity field still shown.

    ``person`` holds the original values. A value counts where it stands alone,
    ignoring case: no letter or digit directly before or after it. Existing
    test records are not searched. Each person's values meet the rows in hashed
    parts: all of them together may be far larger than a table's files suggest,
    and a task holds one part only, however many rows one person has.
    """
    value = lambda f: F.lower(F.trim(F.col(f)))
    known = person.where(~F.coalesce(F.lower(policy.pin_column).startswith(policy.pin_prefix.lower()), F.lit(False))).select(
        key_norm(policy.root_key).alias("_owner"),
        F.filter(F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("value")) for f in FIELDS]), lambda k: k["value"] != "").alias("values"),
    )
    rows = []
    for name, df in written.items():
        owner = next((c for k in OWNER_KEYS for c in df.columns if c.lower() == k), None)
        texts = [c for c, kind in df.dtypes if kind == "string"]
        if owner:
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lower(F.col(c)).alias("text")) for c in texts])
            rows.append(df.select(F.lit(name).alias("table_name"), key_norm(owner).alias("_owner"), cells.alias("cells")))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace("known.value", F.lit("\\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    owned = reduce(DataFrame.unionByName, rows).join(known.hint("shuffle_hash"), "_owner")
    pairs = owned.select("table_name", "_owner", "values", F.explode("cells").alias("cell")).select("table_name", "_owner", "cell.*", F.explode("values").alias("known"))
    shown = pairs.where(F.contains("text", F.col("known.value")) & F.rlike("text", alone))
    # Counting structs instead of keys makes Spark deal the hits anew, so that it
    # may split the rows of a very active person among tasks before.
    return shown.groupBy("table_name", "column_name", F.col("known.field").alias("field")).agg(
        F.count(F.lit(1)).alias("row_hits"), F.count_distinct(F.struct("_owner")).alias("persons")
    )
