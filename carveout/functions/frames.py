"""Small literal frames built inside the JVM.

Reports and lists of names are a handful of rows known on the driver.
Building them from Python objects would ship pickled rows through a Python
worker; a ``VALUES`` relation is planned as a local relation instead.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sql_literal(value: object) -> str:
    """A Python value as Spark SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int | decimal.Decimal):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_frame(spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType) -> DataFrame:
    """A frame of ``rows`` with ``schema``'s column names and types."""
    rows = list(rows)
    typed = [F.col(f"`c{i}`").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f"c{i}" for i in range(len(schema.fields)))
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})").select(*typed)
