"""Writing rows to message topics, batch by batch, so a replayed micro-batch writes the same files again.

With the ``parquet`` transport a topic is a folder of envelope rows. Each writer has a sub-folder and a partition of its
own, named by an id that stays the same over restarts, and in it one folder per micro-batch, overwritten if that batch
runs again after a failure. Offsets rise from batch to batch within a writer's partition: the writer notes where its last
batch began and ended, so the next one goes on from there, whatever its number, and a batch that runs again begins where it did.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE
from eventide.sources.store import read_text, write_text

TASKS = 1 << 16  # tasks that can write one batch: they take turns in numbering its rows


def _offset(first: int) -> Column:
    row_id = F.monotonically_increasing_id()  # the task number from bit 33 on, the row's place below
    task, row = F.shiftright(row_id, 33), row_id.bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.lit(first) + row * F.lit(TASKS) + task
    return F.when(task < TASKS, offset).otherwise(F.raise_error(F.lit(f"a batch has more than {TASKS} tasks")).cast("long"))


def _marks(spark: SparkSession, folder: str) -> list[dict]:
    """What the writer has noted in its two marks, the newest last; one that was cut off while it was written is left out."""
    found = []
    for slot in (0, 1):
        text = read_text(spark, f"{folder}/_mark{slot}")
        try:
            found.append({**json.loads(text or ""), "slot": slot})
        except json.JSONDecodeError:
            continue
    return sorted(found, key=lambda mark: mark["end"])


def envelope(df: DataFrame, topic: str, first_offset: int, writer: str, value: str | Column = "value",
             key: str | Column | None = None) -> DataFrame:
    """Rows as keyless (or keyed) messages of ``topic`` in the envelope shape."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.lit(None).cast("binary") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(k.cast("binary").alias("key"), v.cast("binary").alias("value"), F.lit(topic).alias("topic"),
                     F.lit(zlib.crc32(writer.encode()) >> 1).alias("partition"), _offset(first_offset).alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).to(ENVELOPE)


def write_topic_batch(df: DataFrame, location: str, topic: str, batch_id: int, transport: str = "parquet", *, writer: str,
                      value: str | Column = "value", key: str | Column | None = None) -> None:
    """Append one micro-batch of rows to a topic.

    With the Parquet transport a batch that runs again replaces what this ``writer`` wrote for it, and nothing else; with
    Kafka it is sent again, so readers may see its messages twice.
    """
    if transport == "kafka":
        cols = [(F.col(value) if isinstance(value, str) else value).cast("string").alias("value")]
        if key is not None:
            cols.append((F.col(key) if isinstance(key, str) else key).cast("string").alias("key"))
        out = df.select(*cols)
        out.write.format("kafka").option("kafka.bootstrap.servers", location).option("topic", topic).save()
        return
    if transport != "parquet":
        raise ValueError(f"unknown transport {transport!r}")
    spark, folder = df.sparkSession, f"{location.rstrip('/')}/writer={zlib.crc32(writer.encode()):08x}"
    marks = _marks(spark, folder)
    last = marks[-1] if marks else {"batch": None, "end": 0, "slot": 1}
    first = last["first"] if last["batch"] == batch_id else last["end"]
    written = f"{folder}/batch={batch_id}"
    envelope(df, topic, first, writer, value, key).write.mode("overwrite").parquet(written)
    end = spark.read.schema(ENVELOPE).parquet(written).agg(F.max("offset")).first()[0]
    mark = {"batch": batch_id, "first": first, "end": first if end is None else end + 1}
    slot = last["slot"] if last["batch"] == batch_id else 1 - last["slot"]
    write_text(spark, f"{folder}/_mark{slot}", json.dumps(mark))


def write_batch_table(df: DataFrame, location: str, batch_id: int, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> None:
    """Write one micro-batch to ``location/batch=<id>``, replacing what an earlier attempt of it wrote."""
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(f"{location.rstrip('/')}/batch={batch_id}")
