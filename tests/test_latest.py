"""The table of latest readings; all messages are made up for the tests."""

import datetime as dt

import pytest

from eventide.streaming.latest import KEPT_VERSIONS, last_readings, start_last_readings
from fixtures import envelope_frame, envelope_rows, reading_json

ROWS = [(b"a", "2024-05-02T10:00:05Z", 1), (b"b", "2024-05-02T10:00:00Z", 2), (b"a", "2024-05-02T10:00:01Z", 3),
        (None, "2024-05-02T11:00:00Z", 4), (b"", "2024-05-02T10:00:00Z", 5), (b"b", "2024-05-02T12:00:00+02:00", 6),
        (b"A", "2024-05-02T09:00:00Z", 7), (b"a", "2024-05-02T10:00:04.999Z", 8)]


def _messages():
    rows = envelope_rows([reading_json(t, d) for _, t, d in ROWS], keys=[k for k, _, _ in ROWS])
    return [*rows, *envelope_rows([b"{}", None, b'{"timestamp":"2025-01-01T00:00:00Z","data":1}}'], first_offset=50, keys=[b"a"] * 3)]


def _run(spark, tmp_path, per_trigger):
    query = start_last_readings(spark, str(tmp_path / "topic"), str(tmp_path / "table"), str(tmp_path / "ckpt"),
                                source_options={"maxFilesPerTrigger": str(per_trigger)}, trigger={"availableNow": True})
    query.awaitTermination(300)
    assert query.exception() is None


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_latest_readings_for_any_batching_and_after_a_stop(spark, tmp_path, per_trigger):
    assert last_readings(spark, str(tmp_path / "table")).count() == 0
    rows = _messages()
    for part in (rows[:5], rows[5:]):
        for row in part:
            envelope_frame(spark, [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        _run(spark, tmp_path, per_trigger)
    at = dt.datetime(2024, 5, 2, 10)
    found = last_readings(spark, str(tmp_path / "table")).selectExpr("device", "date_format(ts, 'yyyy-MM-dd HH:mm:ss') AS ts", "data").collect()
    assert sorted(found) == sorted([("a", str(at.replace(second=5)), 1), ("b", str(at), 6), ("", str(at), 5), ("A", str(at.replace(hour=9)), 7)])
    assert len(list((tmp_path / "table").iterdir())) <= 2 * KEPT_VERSIONS  # each of the two runs deletes its own
