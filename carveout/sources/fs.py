"""File-system checks through Hadoop's FileSystem API.

Spark reads and writes through Hadoop file systems (local disk, HDFS, object
stores), so path checks go through the same API rather than ``os.path``: a
target is compared with the source after both are fully qualified, and table
folders are listed on whatever store they live in. Only metadata crosses to
Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` with no trailing slash."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_directory, length) of the entries directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(str(s.getPath().getName()), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """URIs of the files at or under ``path``, without those that Spark takes for hidden."""
    fs, p = _fs_and_path(spark, path)
    root = str(fs.makeQualified(p).toString())
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        files.append(str(found.next().getPath().toString()))
    return [f for f in files if not any(part.startswith(("_", ".")) for part in f[len(root) :].split("/"))]


def parquet_columns(spark: SparkSession, file: str) -> list[str]:
    """Names of the top-level columns in the footer of a Parquet file."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return [str(field.getName()) for field in reader.getFileMetaData().getSchema().getFields()]
    finally:
        reader.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size, file and folder counts and modification time of ``path``.

    Two metadata calls however many files a table has; adding, removing or
    replacing files changes the result.
    """
    fs, p = _fs_and_path(spark, path)
    summary = fs.getContentSummary(p)
    mtime = int(fs.getFileStatus(p).getModificationTime())
    return f"{int(summary.getLength())}:{int(summary.getFileCount())}:{int(summary.getDirectoryCount())}:{mtime}"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when ``a`` equals, contains or lies inside ``b``."""
    qa, qb = qualify(spark, a) + "/", qualify(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of a small file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (atomic on HDFS and local disks)."""
    fs, p = _fs_and_path(spark, src)
    return bool(fs.rename(p, _fs_and_path(spark, dst)[1]))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run (scratch only)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
