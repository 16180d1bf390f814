"""Wiki edit events landed in a topic: JSON messages whose send time is the arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import WIKI_EDIT

EDIT_FIELDS = [f for f in WIKI_EDIT.fields if f.name not in ("seq", "arrived_at")]


def edit_source(messages: DataFrame) -> DataFrame:
    """Edit events from topic messages: the JSON fields, ``arrived_at`` = message send time, ``seq`` = offset.

    Works on a batch replay or a stream of the topic; unreadable messages give
    null fields and are skipped by the edit queries (null user).
    """
    schema = T.StructType(EDIT_FIELDS)
    parsed = F.from_json(F.col("value").cast("string"), schema)
    return messages.select(F.col("offset").alias("seq"), F.col("timestamp").alias("arrived_at"),
                           parsed.alias("_e")).select("seq", "arrived_at", *[F.col(f"_e.{f.name}") for f in EDIT_FIELDS])
