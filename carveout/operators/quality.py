"""Input checks that find rows the masking and subsetting rules cannot use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import is_canonical_guid, strict_yyyymmdd
from carveout.policy import Policy


def birth_date_rejects(person: DataFrame, policy: Policy) -> DataFrame:
    """Person rows whose birth date is missing or not a real ``yyyyMMdd`` date.

    These rows can never be selected for a slot. Columns as stored.
    """
    dob = F.col(policy.birth_date)
    return person.where(strict_yyyymmdd(dob).isNull()).select(policy.root_key, policy.tenant_key, policy.birth_date)


def guid_case_violations(tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]]) -> DataFrame:
    """Per table and GUID column: non-NULL values, lower-case ones, malformed ones.

    A value is canonical when it is 8-4-4-4-12 upper-case hexadecimal digits.
    ``lower_case`` values become canonical once upper-cased. One aggregation
    per table, all in one job.
    """
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        aggs = []
        for c in cols:
            v = F.col(c)
            ok = is_canonical_guid(v)
            ok_upper = is_canonical_guid(F.upper(v))
            aggs += [
                F.count(v).alias(f"{c}__n"),
                F.count_if(v.isNotNull() & ~ok & ok_upper).alias(f"{c}__l"),
                F.count_if(v.isNotNull() & ~ok_upper).alias(f"{c}__m"),
            ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__n").alias("non_null"),
                            F.col(f"{c}__l").alias("lower_case"),
                            F.col(f"{c}__m").alias("malformed"),
                        )
                        for c in cols
                    ]
                )
            ).alias("s")
        ).select(F.lit(table).alias("table_name"), "s.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)
