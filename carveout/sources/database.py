"""A database as a set of named DataFrames, with its scan and its sinks.

Table names compare case-insensitively, as in the source databases these
extracts come from. Reading is lazy: a scan only lists the folder and reads
Parquet footers; rows move when a job writes or counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carveout.sources import fs

TABLE_SUFFIXES = (".parquet",)

T = TypeVar("T")

# Independent table writes submitted at once. Each write is its own Spark
# job; running several lets small tables fill the executors while the driver
# commits another table's files.
CONCURRENT_WRITES = 8

# Footers read at once; each read mostly waits for the store.
CONCURRENT_FOOTERS = 32


def run_concurrently(tasks: Mapping[str, Callable[[], T]], workers: int = CONCURRENT_WRITES) -> dict[str, T]:
    """Run independent Spark actions from a thread pool; results by name.

    The first failure is raised after the other submitted actions finish.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


class Database(Mapping):
    """Case-insensitive mapping of table name to DataFrame.

    Frames are never mutated: a run builds new frames from these and writes
    them elsewhere.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], location: str | None = None):
        self.spark = spark
        self.location = location
        self._tables = {name.lower(): (name, df) for name, df in tables.items()}

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._tables[name.lower()][1]
        except KeyError:
            raise KeyError(f"table {name!r} is not in the database") from None

    def __iter__(self):
        return (name for name, _ in self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and name.lower() in self._tables

    def stored_name(self, name: str) -> str:
        return self._tables[name.lower()][0]


def _same_shape(actual: StructType, declared: StructType) -> bool:
    a = [(f.name.lower(), f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name.lower(), f.dataType.simpleString()) for f in declared.fields]
    return a == d


def file_without_columns(spark: SparkSession, path: str, declared: StructType) -> tuple[str, list[str]] | None:
    """A Parquet file under ``path`` that lacks declared columns, and which; None when all files have them.

    Only footers are read, a few kilobytes a file whatever its rows, so files
    without rows are covered too.
    """

    def absent(file: str) -> list[str]:
        held = {name.lower() for name in fs.parquet_columns(spark, file)}
        return [name for name in declared.names if name.lower() not in held]

    files = fs.data_files(spark, path)
    with ThreadPoolExecutor(CONCURRENT_FOOTERS) as pool:
        return next(((file, names) for file, names in zip(files, pool.map(absent, files), strict=True) if names), None)


def list_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Table name -> path for every table stored in ``location``.

    A table is a ``name.parquet`` file or folder, or a plain folder of
    Parquet files written by Spark.
    """
    out = {}
    for name, is_dir, _ in fs.children(spark, location):
        if name.startswith(("_", ".")):
            continue
        for suffix in TABLE_SUFFIXES:
            if name.lower().endswith(suffix):
                out[name[: -len(suffix)]] = f"{location.rstrip('/')}/{name}"
                break
        else:
            if is_dir:
                out[name] = f"{location.rstrip('/')}/{name}"
    return out


def scan_database(
    spark: SparkSession,
    location: str,
    tables: Iterable[str] | None = None,
    declared: Mapping[str, StructType] | None = None,
    fmt: str = "parquet",
    every_file: bool = False,
) -> Database:
    """Read whole tables by name from a folder.

    ``tables`` limits the scan to the names given (missing ones are left
    out; see :func:`carveout.plans.strip_run.validate_inputs`). When a
    declaration is given for a table, the stored columns and types must equal
    it, or the scan fails naming the table. With ``every_file`` that holds for
    each of its files.
    """
    found = list_tables(spark, location)
    by_lower = {n.lower(): n for n in found}
    wanted = [by_lower[t.lower()] for t in tables if t.lower() in by_lower] if tables is not None else list(found)
    decl = {k.lower(): v for k, v in (declared or {}).items()}

    def read(name: str) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            try:
                df = spark.read.format(fmt).option("mergeSchema", every_file).load(found[name])
            except (PySparkException, Py4JJavaError) as e:
                raise SchemaMismatch(f"the files of table {name!r} at {found[name]} have different schemas") from e
            schema = decl.get(name.lower())
            if schema is not None and not _same_shape(df.schema, schema):
                raise SchemaMismatch(
                    f"table {name!r} at {found[name]} has schema {df.schema.simpleString()}, "
                    f"declared {schema.simpleString()}"
                )
            if schema is not None and every_file and fmt == "parquet":
                lacking = file_without_columns(spark, found[name], schema)
                if lacking is not None:
                    raise SchemaMismatch(f"file {lacking[0]} of table {name!r} lacks the declared columns {', '.join(lacking[1])}")
            return df

        return run

    # Reading a footer is a small job per table; the tables are opened at once.
    frames = run_concurrently({name: read(name) for name in wanted})
    return Database(spark, frames, location)


def table_sizes(db: Database, names: Iterable[str] | None = None) -> DataFrame:
    """One row per table: table_name, row_count, column_count.

    All counts run as one Spark job; only the column count is known on the
    driver. Counting reads no column data from Parquet.
    """
    parts = [
        db[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"),
            F.col("row_count"),
            F.lit(len(db[n].columns)).cast("int").alias("column_count"),
        )
        for n in (names if names is not None else list(db))
    ]
    return reduce(DataFrame.unionByName, parts)


def refuse_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Fail when the target equals, contains or lies inside the source.

    Overwriting a folder that the same plan reads deletes the input, so this
    check runs before anything is written.
    """
    if fs.overlaps(spark, source, target):
        raise ValueError(f"target {target!r} overlaps source {source!r}; choose a separate location")


def snapshot_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store a query result as a new table and return it read back.

    The location must not exist; an existing one fails before any write and
    is left unchanged.
    """
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_database(
    db: Database,
    target: str,
    names: Iterable[str] | None = None,
    source: str | None = None,
) -> Database:
    """Write each table to ``target/<name>`` and return the written tables.

    Tables keep their rows, values and schema; empty tables keep their
    schema because they are written unpartitioned. The source is never
    written to, and a target that overlaps it is refused.
    """
    spark = db.spark
    src = source or db.location
    if src is not None:
        refuse_overlap(spark, src, target)

    def write(name: str) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            path = f"{target.rstrip('/')}/{name}"
            db[name].write.mode("errorifexists").parquet(path)
            return spark.read.parquet(path)

        return run

    out = run_concurrently({name: write(name) for name in (names if names is not None else list(db))})
    return Database(spark, out, target)


def input_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Stored bytes of the files a frame scans.

    Lists each input folder once (not each file), so a table of many
    thousands of files costs a handful of metadata calls.
    """
    files = set(df.inputFiles())
    folders = {f.rsplit("/", 1)[0] for f in files}
    total = 0
    for folder in folders:
        for name, is_dir, length in fs.children(spark, folder):
            if not is_dir and f"{folder}/{name}" in files:
                total += length
    return total


def compact_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    target_file_bytes: int = 128 * 1024 * 1024,
    size_bytes: int | None = None,
) -> DataFrame:
    """Rewrite ``df`` into few files of similar size and read it back.

    The file count is the stored size divided by ``target_file_bytes``; a
    round-robin repartition then gives every file the same number of rows,
    so none is tiny unless the whole table is. Rows are unchanged.
    """
    if size_bytes is None:
        size_bytes = input_bytes(spark, df)
    n_files = max(1, math.ceil(size_bytes / target_file_bytes))
    df.repartition(n_files).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
