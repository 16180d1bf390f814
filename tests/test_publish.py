"""Batch writers: topics read back equal the queries, the store answers the dashboard, re-runs do not duplicate."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import dashboard, edits, publish, readings
from eventide.sources.topics import read_topics


def _values(spark, topic_dir, topic):
    return [r[0] for r in read_topics(spark, topic_dir, topic).select(F.col("value").cast("string")).collect()]


def test_topics_receive_the_results(spark, sf_small, tmp_path):
    rollups, results = str(tmp_path / "rollups"), str(tmp_path / "results")
    for _ in range(2):
        publish.publish_rollup_messages(spark, sf_small, rollups)
        publish.publish_edit_volume(spark, sf_small, results)
    sent = sorted(json.loads(v)["ts"] for v in _values(spark, rollups, "rollup-output"))
    assert len(sent) == readings.reading_rollup(spark, sf_small).count() == len(set(sent))
    assert sorted(_values(spark, results, "edit-volume")) == sorted(
        r.value for r in edits.edit_volume(spark, sf_small).collect())


def test_loudness_publish(spark, sf_small, tmp_path):
    readings_topic, rollups = str(tmp_path / "readings"), str(tmp_path / "rollups")
    publish.publish_loudness(spark, sf_small, readings_topic, rollups)
    msgs = [json.loads(v) for v in _values(spark, readings_topic, "mic-input")]
    assert msgs and all(set(m) == {"timestamp", "data"} for m in msgs)
    from eventide.plans import audio
    assert len(msgs) == audio.loudness_readings(spark, sf_small).count()
    sent = sorted((json.loads(v)["ts"], json.loads(v)["v"]) for v in _values(spark, rollups, "rollup-output"))
    expected = sorted((r.ms, r.v) for r in audio.loudness_rollup(spark, sf_small)
                      .select(F.unix_millis("ts").alias("ms"), "v").collect())
    assert sent == expected


def test_store_then_dashboard(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    for _ in range(2):
        publish.store_rollup_documents(spark, sf_small, store)
    stored = publish.stored_second_histogram(spark, store)
    direct = dashboard.dashboard_from_topic(spark, sf_small)
    assert sorted(stored.collect()) == sorted(direct.collect())
    assert os.path.isdir(os.path.join(store, "rollups"))
    row = publish.stored_trailing_total(spark, store).collect()[0]
    assert row.doc_count == dashboard.rel.trailing_sum(dashboard.rollup_loader(spark, sf_small), "doc_time", "v",
                                                      dashboard.DEFAULT_NOW).collect()[0].doc_count


def test_print_lines(spark, sf_small, capsys):
    n = publish.print_lines(readings.log_positions(spark, sf_small).select("topic"), "topic")
    assert n == len(capsys.readouterr().out.splitlines())


def test_stored_trailing_total_prunes_day_partitions(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    publish.store_rollup_documents(spark, sf_small, store)
    plan = publish.stored_trailing_total(spark, store)._jdf.queryExecution().executedPlan().toString()
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert partition_filters and all("day" in line for line in partition_filters), plan


def test_rebuilt_store_holds_every_rollup_once(spark, tmp_path):
    # Made-up documents: copies in two indices, another value for the same second, and two without a time of their own.
    import datetime as dt

    from eventide.plans import publish
    from eventide.sources.store import read_indices

    day = dt.datetime(2024, 5, 2)
    rows = {"rollups": [(day, 1, 5), (day, 1, 6), (day, None, None), (day, None, None), (day, 2, None)],
            "rollups-replay": [(day + dt.timedelta(days=1), 1, 5), (day + dt.timedelta(days=1), 2, None)], "metrics": [(day, 1, 5)]}
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    for index, docs in rows.items():
        spark.createDataFrame(docs, "doc_time timestamp, ts long, v long").selectExpr("*", "to_date(doc_time) AS day") \
            .write.partitionBy("day").parquet(f"{old}/{index}")
    before = sorted((p, p.stat().st_mtime_ns) for p in (tmp_path / "old").rglob("*"))
    publish.rebuild_rollup_store(spark, old, new)
    found = read_indices(spark, new).select("doc_time", "ts", "v", "copies", "day").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(day, 1, 5, 2, day.date()), (day, 1, 6, 1, day.date()), (day, 2, None, 2, day.date()), *[(day, None, None, 1, day.date())] * 2], key=str)
    assert sorted((p, p.stat().st_mtime_ns) for p in (tmp_path / "old").rglob("*")) == before
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish.rebuild_rollup_store(spark, old, new)
