"""Message decoders: which messages are readings, why others are not, and the archive's strict rules."""

from pyspark.sql import functions as F

from eventide.functions.jsoncodec import archive_record, parse_reading, reading_reject_reason, rollup_document
from eventide.functions.text import csv_line, record_line, word_count_line
from eventide.functions.timefmt import iso_at_offset, iso_instant
from eventide.operators.readings import decode_readings, reading_rejects
from eventide.plans.dashboard import load_documents
from fixtures import envelope_frame, envelope_rows

# Made-up irregular messages, each with the reason it is not a reading.
CASES = [
    (None, "null"),
    (b"", "empty"),
    (b"{bad", "not_json"),
    (b'{"timestamp":"2024-03-25T00:00:00Z" "data":1}', "not_json"),
    (b"null", "not_object"),
    (b"[1,2]", "not_object"),
    (b'{"data":5}', "bad_timestamp"),
    (b'{"timestamp":1711324800000,"data":5}', "bad_timestamp"),
    (b'{"timestamp":"2024-03-25 00:00:00","data":5}', "bad_timestamp"),
    (b'{"timestamp":"2024-03-25T00:00:00.1234Z","data":5}', "bad_timestamp"),
    (b'{"timestamp":"2024-03-25T00:00:00Z"}', "bad_data"),
    (b'{"timestamp":"2024-03-25T00:00:00Z","data":null}', "bad_data"),
    (b'{"timestamp":"2024-03-25T00:00:00Z","data":"5"}', "bad_data"),
    (b'{"timestamp":"2024-03-25T00:00:00Z","data":5.0}', "bad_data"),
    (b'{"data":-1,\n "timestamp":"2024-03-25T05:30:00.5+05:30","note":"x"}', None),
]


def test_reading_reasons(spark):
    msgs = envelope_frame(spark, envelope_rows([v for v, _ in CASES]))
    got = {r.offset: r.reason for r in reading_rejects(msgs).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == expected
    readings = decode_readings(msgs).collect()
    assert len(readings) == 1 and readings[0].data == -1
    assert readings[0].ts.isoformat() == "2024-03-25T00:00:00.500000"


def test_iso_instants_and_restamping(spark):
    df = spark.createDataFrame([("2019-03-06T16:00:01+01:00",), ("2019-03-06T15:00:01.1Z",),
                                ("2019-03-06T16:00:01.120+01:00",), ("2019",)], "t string")
    out = df.select(iso_instant("t").alias("ts")).select(iso_at_offset("ts", "+02:00").alias("s")).collect()
    assert [r.s for r in out] == ["2019-03-06T17:00:01+02:00", "2019-03-06T17:00:01.1+02:00",
                                  "2019-03-06T17:00:01.12+02:00", None]


# Made-up archive messages and the strict decoder's verdicts.
ARCHIVE = [
    ('{"timestamp":"t","data":5}', None, "t", 5),
    ('{"timestamp":1711324800000,"data":5}', None, "1711324800000", 5),
    ('{"timestamp":"t"}', None, "t", 0),
    ('{"timestamp":1.50e3, "data":2}', None, "1.50e3", 2),
    ('{"timestamp":"t","data":"5"}', None, "t", 5),
    ('{"timestamp":"t","data":-5.7}', None, "t", -5),
    ('{"data":1}', None, None, 1),
    ('{"timestamp":"t","data":1,"x":2}', "unknown_field", None, None),
    ('{"timestamp":true,"data":1}', "bad_timestamp", None, None),
    ('{"timestamp":"t","data":"5.5"}', "bad_data", None, None),
    ('{"timestamp":"t","data":[1]}', "bad_data", None, None),
    ("null", "not_object", None, None),
    ("{bad", "not_json", None, None),
    ('{"data":1}] x', "not_json", None, None),
    ('{"data":1}}', "not_json", None, None),
    ("", "empty", None, None),
    (None, "null", None, None),
]


def test_archive_strict_decode(spark):
    df = spark.createDataFrame([(m,) for m, *_ in ARCHIVE], "s string").select(archive_record("s").alias("r"))
    for row, (_, reason, ts, data) in zip(df.collect(), ARCHIVE):
        assert row.r.reason == reason
        if reason is None:
            assert (row.r.timestamp, row.r.data) == (ts, data)


def test_text_lines(spark):
    df = spark.createDataFrame([("Hello", 2, 'a,"b"'), (None, None, None)], "w string, n long, t string")
    out = df.select(word_count_line("w", "n").alias("wc"), record_line("t", "n").alias("rec"),
                    csv_line("t", "n").alias("csv")).collect()
    assert out[0].wc == "WC Hello 2" and out[1].wc == "WC null null"
    assert out[0].rec == 'Record{timestamp=a,"b", data=2}'
    assert out[0].csv == '"a,""b""",2' and out[1].csv == ","


def test_only_one_json_object_is_a_reading(spark):
    # Made-up messages: damaged, doubled or wrapped readings must not pass for one.
    good = '{"timestamp":"2024-05-02T08:00:00Z","data":9223372036854775807}'
    cases = [(good, None), (good.replace('"', "'"), "not_json"), (good + " x", "not_json"), (good + good, "not_json"),
             (good + ',"k":1', "not_json"), (good + "}", "not_json"), (good + "} junk", "not_json"), (good + "] x", "not_json"),
             (good + "],[2", "not_json"), ('1,"k":2', "not_json"), ("[1] x", "not_json"), ('"} x"', "not_object"),
             (good[:-1] + ',"note":["}]",{"a":1}]} ', None), ("123 abc", "not_json"), ("'abc'", "not_json"), ("123", "not_object"),
             (good.replace("Z", "Z\\n"), "bad_timestamp")]
    df = spark.createDataFrame(cases, "t string, expected string")
    reason = reading_reject_reason("t", parse_reading("t"), is_null=F.lit(False), is_empty=F.lit(False))
    assert [(r.t, r.reason) for r in df.select("t", reason.alias("reason")).collect()] == cases


def test_long_numbers_survive(spark):
    most = 9223372036854775807
    df = spark.createDataFrame([('{"ts":"%d","v":"%d"}' % (most, most),)], "t string")
    got = df.select(rollup_document("t", F.lit("2024-05-02").cast("timestamp")).alias("d")).first().d
    assert (got.ts, got.v, got.tags) == (most, most, ["_dateparsefailure"])
    assert df.select(archive_record(F.lit('{"data":"%d"}' % most)).alias("a")).first().a.data == most


def test_loaded_rollups_are_whole_json_values(spark):
    # Made-up messages with text behind the rollup.
    df = spark.createDataFrame([('{"ts":1,"v":2}' + end,) for end in ("", "]", "}", "} x", "],[1")], "t string")
    got = [r.d for r in df.select(rollup_document("t", F.lit("2024-05-02").cast("timestamp")).alias("d")).collect()]
    assert (got[0].ts, got[0].v, got[0].tags) == (1, 2, None)
    assert all((d.ts, d.v, d.tags) == (None, None, ["_jsonparsefailure", "_dateparsefailure"]) for d in got[1:])


def test_loading_skips_only_null_and_empty_messages(spark):
    # Made-up messages, most of them damaged.
    texts = [None, "", " ", "null", "7", "[1]", "{", "{}", '{"ts":1,"v":2}', '{"ts":1,"v":2}', '{"ts":"1","v":"x"}', '{"ts":1.5,"v":null}',
             '{"ts":9223372036854775807,"v":1}', '{"v":1,"v":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("binary").alias("value"),
                                                                         F.lit("2024-05-02").cast("timestamp").alias("timestamp"))
    whole = df.select(rollup_document(F.col("value").cast("string"), "timestamp").alias("d")).collect()
    got = load_documents(df).drop("day").collect()
    assert [tuple(r) for r in got] == [tuple(r.d) for r in whole[2:]]
    assert [(r.ts, r.v, r.tags) for r in got[6:8]] == [(1, 2, None)] * 2
    assert (got[-1].v, got[-1].tags) == (2, ["_dateparsefailure"])
