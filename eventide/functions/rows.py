"""Row selection that keeps expensive expressions (JSON parsing) evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *cols: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``cols``.

    A plain ``where`` on a column defined by a parse lets the optimizer push the
    filter below the projection, copying the parse into the filter: every row is
    then parsed twice, and before any repartitioning. Written as an explode of a
    zero-or-one-element array there is no filter to push, so the parse computed
    in ``df`` is evaluated once per row.
    """
    packed = F.when(condition, F.array(F.struct(*cols)))  # a null array explodes to no row
    return df.select(F.explode(packed).alias("_row")).select("_row.*")
