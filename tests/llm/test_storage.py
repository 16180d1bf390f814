"""Intermediate tables, and rows whose columns are named like an operation's own; all rows are made up for the tests."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa

from eventide.llm.shipping import ship_package
from eventide.llm.similarity import keep_one_of_each
from eventide.llm.storage import discard, stored
from eventide.session import BATCH_BYTES


def test_only_stored_tables_are_discarded(spark, tmp_path):
    own = f"{tmp_path}/own"
    spark.range(3).write.parquet(own)
    first, second = stored(spark.range(4), "numbers"), stored(spark.range(5), "numbers")
    discard(spark.read.parquet(own))
    discard(first)
    assert spark.read.parquet(own).count() == 3 and second.count() == 5
    assert not Path(unquote(urlparse(first.inputFiles()[0]).path)).exists()


def test_columns_of_any_name_stay(spark):
    names = "doc_id long, text string, score double, n_words int, count int, goes int, mark_id int, row int, own_id int"
    rows = [(i, text, 0.5, 7, 8, 9, 10, 11, 12) for i, text in enumerate(["a b c d e f", "A b c d e f", "other", None])]
    kept = keep_one_of_each(spark.createDataFrame(rows, names))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]
    assert kept.columns == [name.split()[0] for name in names.split(", ")]


def test_tasks_are_handed_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.num_rows * 4000]})

    ship_package(spark)
    rows = spark.range(9000).coalesce(1).selectExpr("repeat('x', 4000) AS text").mapInArrow(sizes, "bytes long").collect()
    assert sum(r.bytes for r in rows) == 36_000_000 and max(r.bytes for r in rows) < BATCH_BYTES * 1.1
