"""Batch word totals: the sum of given frequencies per exact word, in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.text import word_count_line
from eventide.operators.relational import project_to_schema, sql_over_views
from eventide.plans import tables
from eventide.schemas import WORD_FREQ

WORD_TOTALS_SQL = "SELECT word, SUM(frequency) AS frequency FROM {wc} GROUP BY word"


def word_totals_of(pairs: DataFrame) -> DataFrame:
    """``(word, frequency)`` totals per exact word, shaped as the declared record type.

    Words are not split, trimmed or folded; null words form one group; null
    frequencies are ignored (a word with only nulls gets null).
    """
    spark = pairs.sparkSession
    return project_to_schema(sql_over_views(spark, WORD_TOTALS_SQL, wc=pairs), WORD_FREQ)


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of frequencies per exact word over all rows of the word-frequency table."""
    return word_totals_of(tables.word_freqs(spark, folder))


def word_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals rendered as printed ``WC word frequency`` lines."""
    return word_totals(spark, folder).select("word", word_count_line("word", "frequency").alias("line"))


def word_totals_with_docs(pairs: DataFrame) -> DataFrame:
    """Totals per word plus the number of (document, word) pairs it appears in: ``(word, frequency, docs)``."""
    spark = pairs.sparkSession
    return sql_over_views(spark, "SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency, COUNT(1) AS docs "
                                 "FROM {wc} GROUP BY word", wc=pairs)
