"""Folders for intermediate tables on the storage that all executors share."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.session import checkpoint_root

_written: set[str] = set()  # folders of this process's intermediate tables


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``; without that setting (single-machine runs) a temporary folder."""
    root = checkpoint_root(spark)
    if root is None:
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back, so that later steps do not compute it again.

    Spark deletes the shuffle files of earlier steps once their plans are collected as garbage, which a large heap may
    put off for long; asking for it here keeps disks free in jobs of many steps.
    """
    path = new_folder(df.sparkSession, name)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more; other tables stay."""
    spark = table.sparkSession
    for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
        mine = [path for path in _written if folder.rpartition("/")[2] == path.rpartition("/")[2]]
        for path in mine:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
            _written.remove(path)
