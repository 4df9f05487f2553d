"""Keeping a test copy current as new rows land.

New files of a table arrive in a landing folder in arrival order. A
Structured Streaming query reads them, applies the same row rule as the batch
job (the keep-set semi join, or the mask join) against a static frame that
was computed once at the start, and appends the result to a Parquet target.

Both joins are stream-static and stateless: no watermark is needed and late
rows are never dropped. The file sink commits each micro-batch to its
metadata log together with the checkpointed source offsets, so a query that
stops and restarts on the same checkpoint emits every row exactly once, and
readers of the target see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carveout.operators import masking as mk
from carveout.operators import subset as sb
from carveout.policy import MaskRule


def read_landing(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _append(df: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def subset_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    key: str,
    keep_keys: DataFrame,
    target: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append to ``target`` the landed rows whose ``key`` is in the keep set.

    ``keep_keys`` comes from :func:`subset.parent_keys`; rows with a NULL or
    unknown key are dropped, repeated rows stay repeated. The query processes
    everything landed so far and stops; start it again to pick up new files.
    """
    rows = read_landing(spark, landing, schema)
    return _append(sb.semi_join(rows, key, keep_keys), target, checkpoint, "subset_stream")


def mask_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    ids: DataFrame,
    rule: MaskRule,
    target: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append to ``target`` the landed rows with representatives masked.

    ``ids`` are the representatives from :func:`masking.identities`; every
    landed row is emitted once, masked or unchanged.
    """
    rows = read_landing(spark, landing, schema)
    return _append(mk.mask_table(rows, ids, rule), target, checkpoint, "mask_stream")


def drain(query: StreamingQuery) -> None:
    """Wait until the query has processed everything landed and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
