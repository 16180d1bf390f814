"""Where the queries find their input tables inside a data folder.

Every loader also pins the session time zone to UTC, since bucket boundaries and
rendered times are defined in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import use_utc
from eventide.schemas import EDIT_MESSAGE, LINE, RECORDING, ROLLUP_DOC, WIKI_EDIT, WORD_FREQ
from eventide.sources.topics import read_topics


def path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def topics(spark: SparkSession, folder: str, names: str | Sequence[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_topics(spark, path(folder, "topic_messages"), names)


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(LINE).parquet(path(folder, "reading_lines"))


def wiki_edits(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(WIKI_EDIT).parquet(path(folder, "wiki_edits"))


def edit_messages(spark: SparkSession, folder: str, topic: str = "wiki-edits") -> DataFrame:
    """Messages of the edit topic, with ``processed_at``, the time at which the live edit job took each one."""
    use_utc(spark)
    return spark.read.schema(EDIT_MESSAGE).parquet(path(folder, "edit_messages")).where(F.col("topic") == topic)


def word_freqs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(WORD_FREQ).parquet(path(folder, "word_freqs"))


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(RECORDING).parquet(path(folder, "recordings"))


def rollup_docs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(ROLLUP_DOC).parquet(path(folder, "rollup_docs"))
