"""Clean a document table and pack it for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the input tables. All but
the last return the columns of ``documents``; what a stage returns is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import benchmark_passages
from eventide.llm.language import identify_languages, learn_languages
from eventide.llm.packing import pack_documents
from eventide.llm.repeats import remove_repeats
from eventide.llm.similarity import keep_one_of_each
from eventide.llm.storage import stored


def _enclosed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, so that no stage can change a column of the same name."""
    others = F.struct(F.lit(1).alias("present"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    return docs.select("doc_id", "text", "lang", others)


def _opened(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_enclosed`` with the columns of ``docs``."""
    return found.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in none of the languages that the table names."""
    found = identify_languages(_enclosed(docs), learn_languages(docs))
    return _opened(found.where(~F.col("rejected")), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that repeat earlier text; documents of which nothing remains go."""
    kept = _opened(remove_repeats(_enclosed(docs)).where("n_removed < n_words"), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    found = benchmark_passages(_enclosed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _opened(found.where(F.size("passages") == 0), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what remains into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the whole document table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
