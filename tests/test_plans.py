"""Plan checks: filters reach the scan, columns are pruned, no whole log is ordered in one task."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import one_json_value
from eventide.plans import dashboard, readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(readings.reading_rollup(spark, sf_small))
    assert "EqualTo(topic,sensor-input)]" in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_rule_orders_blocks_not_whole_logs(spark, sf_small):
    plan = _plan(readings.reading_rollup(spark, sf_small))
    window_parts = [line for line in plan.splitlines() if "Window [" in line]
    assert window_parts, plan
    assert any("_blk" in line for line in window_parts)


def test_dashboard_panels_read_three_columns(spark, sf_small):
    plan = _plan(dashboard.dashboard_second_histogram(spark, sf_small))
    assert "ReadSchema: struct<index_name:string,doc_time:timestamp,v:bigint>" in plan
    assert "StartsWith(index_name,rollups)" in plan


def test_results_do_not_depend_on_the_callers_time_zone(spark, sf_small):
    from eventide.plans import readings as r
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    first = sorted(r.restamped_readings(spark, sf_small).collect())
    days = sorted(dashboard.dashboard_day_histogram(spark, sf_small).collect())
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert first == sorted(r.restamped_readings(spark, sf_small).collect())
    assert days == sorted(dashboard.dashboard_day_histogram(spark, sf_small).collect())


@pytest.mark.parametrize("query", ["reading_rollup", "readings_typed", "reading_rejects", "late_readings"])
def test_each_message_is_parsed_once(spark, sf_small, query):
    from eventide.plans import readings as r
    plan = getattr(r, query)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("from_json" in line for line in filters), filters


def test_carry_join_reuses_the_window_partitioning_when_not_broadcast(spark, sf_small):
    from eventide.plans import readings as r
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = r.reading_rollup(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # The rows are shuffled once, by the keys the block window and the join share.
    assert "hashpartitioning(coalesce(" not in plan


def _executed(df):
    """The lines of the plan that ran, without those of the plans that Spark started from."""
    df.collect()
    skip, lines = None, []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip is not None and depth >= skip:
            continue
        skip = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return lines


@pytest.mark.parametrize("query", ["reading_rollup", "late_corrections", "device_second_sums"])
def test_rollups_read_their_topic_once(spark, sf_small, query):
    from eventide.plans import readings as r
    lines = _executed(getattr(r, query)(spark, sf_small))
    assert sum("FileScan parquet" in line for line in lines) == 1
    assert any("ReusedExchange" in line for line in lines)


def test_audio_of_single_recordings_is_not_shuffled(spark, sf_small, tmp_path):
    import datetime as dt

    from eventide.operators import audio as ops
    from eventide.plans import audio
    from eventide.schemas import RECORDING
    assert not any("Exchange" in line for line in _executed(audio.frame_samples(spark, sf_small)))
    at = dt.datetime(2024, 5, 2)  # made-up recordings, one of them repeated
    rows = [("a", at, bytes(20_000)), ("b", at, bytes(4)), ("a", at, bytes(20_000)), (None, at, bytes(2))]
    spark.createDataFrame(rows, RECORDING).write.parquet(f"{tmp_path}/recordings")
    frames = ops.frame_sample_arrays(spark.read.parquet(f"{tmp_path}/recordings"))
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in _executed(frames))
    assert sorted((r.device or "", r.frame_no) for r in frames.collect()) == [("", 0), ("a", 0), ("a", 1), ("b", 0)]


def test_loader_parses_a_message_for_all_its_fields(spark, sf_small):
    parse = spark.range(1).select(one_json_value(F.col("id").cast("string")))
    once = parse._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    for query in (dashboard.rollup_loader, dashboard.dashboard_from_topic):
        assert query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == once > 0
