"""Apply a vectorised function to a text column inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventide.llm.shipping import ship_package

SLICE_BYTES = 2 << 20  # work arrays take many times as much


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most ``limit`` bytes of text, or one longer text.

    Arrow keeps the memory of batches that are gone; it is given back here, as Spark's Python workers outlive their tasks.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def map_texts(df: DataFrame, text: str, function: Callable[[pa.Array], Sequence[pa.Array]], schema: str,
              keep: Sequence[str] | None = None) -> DataFrame:
    """Add the columns of ``schema``, which ``function`` derives from a slice of texts, to the columns ``keep``.

    ``keep`` defaults to all columns. A new column replaces a kept one of the same name. Row order within a
    partition and the partitioning stay as they are; nothing is shuffled.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(schema)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    rows = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.struct(F.lit(None).cast("int").alias("none"))
    packed = df.select(rows.alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    out = StructType([StructField("row", packed.schema["row"].dataType), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["row"], *function(part["text"])], names=["row", *added.names])

    done = packed.mapInArrow(run, out)
    return done.select(*(F.col("row").getField(c).alias(c) for c in kept), *(F.col(c) for c in added.names))


def list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list column whose row i holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
