"""Small operators: event-time parsing, JSON codecs, stamping, edit source."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import decode_json, encode_json
from eventide.operators import eventtime as et
from eventide.schemas import READING_WIRE
from eventide.sources.edits import edit_source
from fixtures import envelope_frame, envelope_rows

UTC = dt.timezone.utc


def test_with_event_time_and_missing_field(spark):
    df = spark.createDataFrame([("2019-03-06T16:00:01.1+01:00", 5)], READING_WIRE)
    row = et.with_event_time(df).collect()[0]
    assert row.ts == dt.datetime(2019, 3, 6, 15, 0, 1, 100000)
    with pytest.raises(et.MissingField):
        et.with_event_time(df, source="time")


def test_encode_then_decode_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 6, 15, 0, 1, tzinfo=UTC), 6)], "ts timestamp, v long")
    enc = encode_json(df, epoch_ms_cols=("ts",))
    assert enc.collect()[0].value == '{"ts":1551884401000,"v":6}'
    back = decode_json(enc, "ts long, v long")
    assert back.collect()[0].asDict() == {"ts": 1551884401000, "v": 6}
    stamped = et.time_from_epoch_ms(back).collect()[0]
    assert stamped["@timestamp"] == dt.datetime(2019, 3, 6, 15, 0, 1)


def test_stamp_readings(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 6, 15, 0, 1, 120999, tzinfo=UTC), 7)], "ts timestamp, data long")
    assert et.stamp_readings(df).collect()[0].asDict() == {"timestamp": "2019-03-06T17:00:01.12+02:00", "data": 7}


def test_decode_json_failfast_stops_on_bad_message(spark):
    df = spark.createDataFrame([("{bad",)], "value string")
    with pytest.raises(Exception):
        decode_json(df, READING_WIRE).collect()


def test_edit_source_from_topic(spark):
    # Made-up edit messages, one of them unreadable.
    msgs = envelope_frame(spark, envelope_rows([b'{"user":"u1","byte_diff":120,"title":"T"}', b"{bad"],
                                               topic="wiki-edits"))
    rows = edit_source(msgs).orderBy("seq").collect()
    assert (rows[0].user, rows[0].byte_diff, rows[0].title) == ("u1", 120, "T")
    assert rows[1].user is None
