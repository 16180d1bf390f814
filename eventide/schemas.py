"""Record shapes used across the library, as explicit Spark schemas (never inferred)."""

from pyspark.sql import types as T

# Message-topic envelope: the column layout of Spark's Kafka source. The Parquet
# transport stores topic logs in the same shape.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A message of the edit topic, with the time at which the live edit job took it.
EDIT_MESSAGE = T.StructType([*ENVELOPE.fields, T.StructField("processed_at", T.TimestampType())])

# A reading as sent on the wire and as a typed table.
READING_WIRE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("data", T.LongType()),
])
READING = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("data", T.LongType()),
])

# Rollup as written to the rollup topic's sink table.
ROLLUP_SINK = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("v", T.LongType()),
])

# The archive's declared row type.
ARCHIVE_ROW = READING_WIRE

WORD_FREQ = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("frequency", T.LongType()),
])

EDIT_TOTAL = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("bytes", T.LongType()),
])

LINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECORDING = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("pcm", T.BinaryType()),
])

ROLLUP_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_time", T.TimestampType()),
    T.StructField("doc_version", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

WIKI_EDIT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("diff_url", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("is_unpatrolled", T.BooleanType()),
    T.StructField("is_bot_edit", T.BooleanType()),
    T.StructField("is_special", T.BooleanType()),
    T.StructField("is_talk", T.BooleanType()),
])
