"""Word totals, edit volume, sink binding and the dashboard panels on hand-worked inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import relational as rel
from eventide.operators.folds import keyed_arrival_sum
from eventide.plans.edits import edit_volume_of
from eventide.plans.words import word_totals_of
from eventide.schemas import ROLLUP_SINK, WORD_FREQ

UTC = dt.timezone.utc


def test_word_totals_sum_not_count(spark):
    # Made-up word frequencies, with case variants, null words and null frequencies.
    pairs = spark.createDataFrame([("tide", 3), ("fog", 4), ("tide", 6), ("Tide", 5), (None, 2),
                                   (None, None), ("x", None)], WORD_FREQ)
    got = {r.word: r.frequency for r in word_totals_of(pairs).collect()}
    assert got == {"tide": 9, "fog": 4, "Tide": 5, None: 2, "x": None}


def test_edit_volume_windows(spark):
    # Made-up edits: (arrival second, user, byte difference).
    rows = [(0.0, "u1", 120), (1.0, "u2", -40), (4.999, "u1", -20), (5.0, "u1", 7), (6.0, "u2", 15),
            (7.0, "u2", -15), (60.0, "u3", 1), (61.0, "u3", None)]
    df = spark.createDataFrame([(dt.datetime.fromtimestamp(t, UTC), u, b) for t, u, b in rows],
                               "arrived_at timestamp, user string, byte_diff int")
    lines = sorted(r.value for r in edit_volume_of(df).collect())
    assert lines == sorted(["(u1,100)", "(u2,-40)", "(u1,7)", "(u2,0)", "(u3,1)"])
    assert keyed_arrival_sum(df, "user", "byte_diff").count() == 5


def test_insert_into_binds_by_position_and_rejects_mismatch(spark):
    ok = spark.createDataFrame([(dt.datetime(2019, 3, 6, tzinfo=UTC), 6)], "wstart timestamp, v long")
    assert rel.insert_into(ok, ROLLUP_SINK).columns == ["ts", "v"]
    bad = spark.createDataFrame([(1, dt.datetime(2019, 3, 6, tzinfo=UTC))], "data long, ts timestamp")
    sink = T.StructType([T.StructField("data", T.LongType()), T.StructField("ts", T.LongType())])
    with pytest.raises(rel.SchemaMismatch, match="does not match"):
        rel.insert_into(bad, sink)


def _docs(spark):
    ms = [1551884401000, 1551884402000, 1551884403000]
    return spark.createDataFrame([(dt.datetime.fromtimestamp(m / 1000, UTC), m, v) for m, v in zip(ms, [6, 6, 9])],
                                 "doc_time timestamp, ts long, v long")


@pytest.mark.parametrize("now,count,total", [
    (dt.datetime(2019, 3, 6, 15, 30, tzinfo=UTC), 3, 21),
    (dt.datetime(2019, 3, 6, 15, 0, 3, tzinfo=UTC), 2, 12),
    (dt.datetime(2019, 3, 6, 16, 0, 2, tzinfo=UTC), 2, 15),
    (dt.datetime(2019, 3, 6, 18, 0, tzinfo=UTC), 0, 0),
])
def test_trailing_sum(spark, now, count, total):
    row = rel.trailing_sum(_docs(spark), "doc_time", "v", now).collect()[0]
    assert (row.doc_count, row.v) == (count, total)


def test_histograms_and_daylight_saving(spark):
    by_second = rel.date_histogram(_docs(spark), "doc_time", "v", "second").collect()
    assert sorted((r.doc_count, r.v) for r in by_second) == [(1, 6), (1, 6), (1, 9)]
    by_minute = rel.date_histogram(_docs(spark), "doc_time", "v", "minute").collect()
    assert [(r.doc_count, r.v) for r in by_minute] == [(3, 21)]
    # 00:30 and 01:30 UTC on 2019-10-27 are both 02:30 in Berlin.
    autumn = spark.createDataFrame([(dt.datetime(2019, 10, 27, 0, 30, tzinfo=UTC), 1),
                                    (dt.datetime(2019, 10, 27, 1, 30, tzinfo=UTC), 2)], "doc_time timestamp, v long")
    assert rel.date_histogram(autumn, "doc_time", "v", "second").count() == 2
    day = rel.date_histogram(autumn, "doc_time", "v", "day").collect()
    assert len(day) == 1
    assert day[0].bucket == dt.datetime(2019, 10, 26, 22, 0)


def test_union_by_pattern_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2)], "ts long, v long")
    b = spark.createDataFrame([(3,)], "ts long")
    c = spark.createDataFrame([(9,)], "x long")
    out = rel.union_by_pattern({"rollups": a, "rollups-replay": b, "metrics-host": c}, "rollups")
    assert sorted((r.ts, r.v) for r in out.collect()) == [(1, 2), (3, None)]
