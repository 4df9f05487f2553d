"""Numbering the rows of a table that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch


def numbered(df: DataFrame, order: Sequence[str], scratch: Scratch, name: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with each row's place ``pos`` (from 0) by ``order``, and the number of rows ``total``.

    Both count within the groups that the columns ``within`` make, which must not
    be null. Rows are dealt to tasks by ranges of the order and numbered there;
    each range starts where the ones before it end, so one group may hold the
    entire table. The dealt rows are written, as another run could draw the
    ranges differently. ``df`` is read twice: write it first if it is costly.
    """
    keys = [*within, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    dealt = scratch.materialize(dealt, name).withColumn("_range", F.shiftright("_at", 33))
    groups = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    ranges = dealt.groupBy(*within, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(groups.orderBy("_range")) - F.col("_n") - F.col("_first")
    ranges = ranges.select(*within, "_range", before.alias("_shift"), F.sum("_n").over(groups).alias("total"))
    return dealt.join(ranges, [*within, "_range"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
