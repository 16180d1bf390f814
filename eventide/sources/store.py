"""The rollup document store: one day-partitioned Parquet table per index under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.relational import union_by_pattern


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists (a metadata call through Hadoop's file system API)."""
    path, fs = _fs(spark, location)
    return bool(fs.exists(path))


def delete_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the caller has written itself."""
    path, fs = _fs(spark, location)
    fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str | None:
    """The content of a small text file, or null if there is none."""
    path, fs = _fs(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, replacing the one before."""
    path, fs = _fs(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def has_rows(spark: SparkSession, location: str) -> bool:
    """Whether a table folder exists and holds any data file."""
    path, fs = _fs(spark, location)
    if not fs.exists(path):
        return False
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_indices(spark: SparkSession, root: str) -> list[str]:
    """Names of the index folders under ``root`` (a metadata listing through Hadoop's file system API)."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")))


def read_indices(spark: SparkSession, root: str, prefix: str = "rollups") -> DataFrame:
    """Every index under ``root`` whose name starts with ``prefix``, as one table with ``index_name``.

    Each index is read on its own (partition discovery per table) and the tables
    are unioned by name; columns an index lacks come back as null.
    """
    tables = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}").withColumn("index_name", F.lit(name))
              for name in list_indices(spark, root) if name.startswith(prefix)}
    return union_by_pattern(tables, prefix)
