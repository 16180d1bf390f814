"""Event-time windows over several logs of one stream, closed by the slowest of them.

A query-wide watermark follows the most advanced log and would drop what slower ones still hold. Here every log has its own
watermark. Each micro-batch adds its partial sums to those of the windows still open, and a window is reported once all logs
have passed it, so no reading that came in time for its log is lost, however the logs are cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import epoch_ms, floor_to
from eventide.operators.durations import to_ms
from eventide.operators.relational import insert_into
from eventide.schemas import ROLLUP_SINK
from eventide.sources.store import delete_folder, list_indices

# Partial sums of open windows by log; a row without ``wstart`` holds its log's latest time and up to when windows are closed.
OPEN = "topic string, partition int, wstart long, v long, latest long, closed long"


class UnknownPartitionError(ValueError):
    """Readings came from a partition that the job does not wait for, so windows may have closed without them."""


class ReportedWindowError(ValueError):
    """A partition that joined later holds readings of windows that were already reported."""


class MissingStateError(ValueError):
    """The open windows of the batches before this one are gone."""


def _before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    earlier = [n for n in (int(name.partition("=")[2]) for name in list_indices(spark, folder)) if n < batch_id]
    if earlier:
        return spark.read.schema(OPEN).parquet(f"{folder}/batch={max(earlier)}")
    if batch_id:
        raise MissingStateError(f"no open windows in {folder} from before batch {batch_id}")
    return spark.createDataFrame([], OPEN)


def closing_windows(send: Callable[[DataFrame, int], None], folder: str, logs: Iterable[tuple[str, int]], *, size: str | int = "1 second",
                    delay: str | int = "1 second") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that turns batches of readings into closed windows ``(ts, v)`` and hands them to ``send``.

    ``logs`` are the (topic, partition) pairs to wait for; one that sends nothing holds all windows open. Open windows are kept in
    ``folder``, one table for each batch, so a batch that runs again starts from the same ones and sends the same rows.
    """
    size_ms, delay_ms, expected, written = to_ms(size), to_ms(delay), set(logs), []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, ms = batch.sparkSession, epoch_ms("ts")
        new = batch.groupBy("topic", "partition", floor_to(ms, size_ms).alias("wstart")).agg(F.sum("data").alias("v"), F.max(ms).alias("latest"))
        rows = _before(spark, folder, batch_id).unionByName(new, allowMissingColumns=True).groupBy("topic", "partition", "wstart").agg(
            F.sum("v").alias("v"), F.max("latest").alias("latest"), F.max("closed").alias("closed")).persist()
        try:
            # One row for each partition of the topic.
            seen = rows.groupBy("topic", "partition").agg(*(F.max(c).alias(c) for c in ("latest", "closed")), F.min("wstart").alias("first")).collect()
            if strange := {(r.topic, r.partition) for r in seen} - expected:
                raise UnknownPartitionError(f"{sorted(strange)} not among {sorted(expected)}; start the job again to include them")
            closed = max((r.closed for r in seen if r.closed is not None), default=None)
            if closed is not None and (behind := [(r.topic, r.partition) for r in seen if r.first is not None and r.first + size_ms <= closed]):
                raise ReportedWindowError(f"{behind} hold readings from before {closed} ms; replay the topic into a new table")
            if len(seen) == len(expected):
                slowest = min(r.latest for r in seen) - delay_ms
                closed = slowest if closed is None else max(closed, slowest)
            is_closed = F.coalesce(F.col("wstart") + size_ms <= F.lit(closed).cast("long"), F.lit(False))
            logs_now = spark.createDataFrame([(r.topic, r.partition, None, None, r.latest, closed) for r in seen], OPEN)
            still_open = rows.where(F.col("wstart").isNotNull() & ~is_closed).select(*logs_now.columns)
            still_open.union(logs_now).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
            sums = rows.where(is_closed).groupBy("wstart").agg(F.sum("v").alias("v"))
            send(insert_into(sums.select(F.timestamp_millis("wstart").alias("wstart"), F.col("v").cast("long")), ROLLUP_SINK), batch_id)
        finally:
            rows.unpersist()
        written.append(f"{folder}/batch={batch_id}")
        if len(written) > 2:
            delete_folder(spark, written.pop(0))  # two batches ago; only the last one can run again
    return run
