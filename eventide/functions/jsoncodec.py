"""JSON codecs for topic messages, as column expressions evaluated inside the JVM.

Three decoders are offered because the jobs differ in how strict they are:

* ``reading`` -- the rollup's lenient ingest: a message is a reading when it is a
  JSON object whose ``timestamp`` is an ISO-8601 instant with offset and whose
  ``data`` is a JSON integer. Extra fields are ignored, anything else is set aside
  with a reason.
* ``archive`` -- the archive's validating ingest: only ``timestamp`` and ``data``
  may appear, with a few coercions (numbers as text, strings holding integers,
  fractions truncated).
* ``rollup document`` -- the document loader: carries on past anything, tagging
  what it could not read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timefmt import iso_instant

CORRUPT = "_corrupt"
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# Typed parse: `data` only converts from a JSON integer token; any other token
# marks the record corrupt. `timestamp` as STRING keeps the raw text of any token.
READING_PARSE = f"m STRUCT<timestamp: STRING, data: BIGINT>, {CORRUPT} STRING"
# Untyped parse: every field as text, so only malformed JSON marks the record corrupt.
TEXT_PARSE = f"m STRUCT<timestamp: STRING, data: STRING>, {CORRUPT} STRING"

# Reasons a message is not a reading, in the order they are checked.
READING_REASONS = ("null", "empty", "not_json", "not_object", "bad_timestamp", "bad_data")
# Reasons a message fails the archive's strict validation, in order.
ARCHIVE_REASONS = ("null", "empty", "not_json", "not_object", "unknown_field", "bad_timestamp", "bad_data")
ARCHIVE_FIELDS = ("timestamp", "data")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _is_one_value(text: Column, whole: Column) -> Column:
    """Whether a text that parses as member ``m`` of the object ``whole`` is one JSON value with nothing behind it.

    Parsers stop after the value they were asked for. Text behind a value can close an object or an array around it too
    early, but not both. An object that ends with the only closing bracket in the text needs no second parse.
    """
    several = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = several.isNotNull() & F.try_variant_get(several, "$[1]", "variant").isNull() & (F.size(F.json_object_keys(whole)) == 1)
    return text.rlike(r"^\s*\{[^\]}]*\}\s*\z") | alone


def _wrapped(text: Column) -> Column:
    """The text as member ``m`` of an object, or null if it is more than one JSON value."""
    whole = F.concat(F.lit('{"m":'), text, F.lit("}"))
    return F.when(_is_one_value(text, whole), whole)


def parse_reading(text: Column | str) -> Column:
    """Struct ``(m, _corrupt)`` with ``m`` the fields (timestamp, data) of a text that is one JSON object."""
    return F.from_json(_wrapped(_c(text)), READING_PARSE, _PERMISSIVE)


def one_json_value(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value, else null."""
    return F.try_variant_get(F.try_parse_json(_wrapped(text)), "$.m", "variant")


def reading_fields(parsed: Column) -> tuple[Column, Column, Column]:
    """(is_reading, event time, data) from a struct made by :func:`parse_reading`."""
    ts, data = iso_instant(parsed["m"]["timestamp"]), parsed["m"]["data"]
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull() & ts.isNotNull() & data.isNotNull()
    return ok, ts, data


def not_json_or_not_object(text: Column) -> Column:
    """For text that is not a JSON object: ``not_object`` when it is some other JSON value, else ``not_json``."""
    return F.when(one_json_value(text).isNotNull(), F.lit("not_object")).otherwise(F.lit("not_json"))


def reading_reject_reason(text: Column | str, parsed: Column, *, is_null: Column, is_empty: Column,
                          empty_reason: str = "empty") -> Column:
    """Why a message is not a reading (first reason that applies), or null for a reading.

    ``parsed`` is the struct from :func:`parse_reading` on ``text``. The untyped
    re-parse only runs for messages the typed parse rejected, which are rare.
    """
    t = _c(text)
    ok, ts, _ = reading_fields(parsed)
    untyped = F.from_json(_wrapped(t), TEXT_PARSE, _PERMISSIVE)
    malformed = untyped.isNull() | untyped[CORRUPT].isNotNull() | untyped["m"].isNull()
    return (
        F.when(is_null, F.lit("null"))
        .when(is_empty, F.lit(empty_reason))
        .when(ok, F.lit(None).cast("string"))
        .when(malformed, not_json_or_not_object(t))
        .when(iso_instant(untyped["m"]["timestamp"]).isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("bad_data"))
    )


def variant_type(v: Column, path: str) -> Column:
    """Spark type name of the JSON value at ``path`` of a variant (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


_NUMERIC = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC) | type_name.startswith("DECIMAL")


def archive_record(text: Column | str) -> Column:
    """Strict decode for the archive: struct ``(reason, timestamp, data)``.

    ``reason`` is null for a passing message. Passing messages are JSON objects
    with fields only among ``timestamp`` and ``data``; ``timestamp`` is a string,
    a number (kept as its JSON text) or null/absent; ``data`` is null/absent (0),
    an integer, a fraction (truncated toward zero) or a string holding an integer.
    """
    t = _c(text)
    v = one_json_value(t)
    kind = F.schema_of_variant(v)
    keys = F.json_object_keys(t)
    ts_type = variant_type(v, "$.timestamp")
    data_type = variant_type(v, "$.data")
    data_text = F.try_variant_get(v, "$.data", "string")
    ts_ok = ts_type.isNull() | (ts_type == "VOID") | (ts_type == "STRING") | _is_number(ts_type)
    data_is_int_text = (data_type == "STRING") & data_text.rlike(r"^-?[0-9]+\z") & data_text.try_cast("long").isNotNull()
    data_ok = (data_type.isNull() | (data_type == "VOID") | data_is_int_text
               | (_is_number(data_type) & F.try_variant_get(v, "$.data", "bigint").isNotNull()))
    unknown = F.exists(keys, lambda k: ~k.isin(*ARCHIVE_FIELDS))
    reason = (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_object"))
        .when(unknown, F.lit("unknown_field"))
        .when(~ts_ok, F.lit("bad_timestamp"))
        .when(~data_ok, F.lit("bad_data"))
    )
    # A numeric timestamp keeps its JSON text exactly (parsers normalise 1.50 to 1.5); a
    # passing message holds only scalar fields, so the number follows its key in the text.
    number_text = F.regexp_extract(t, r'"timestamp"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    timestamp = (F.when(ts_type.isin("VOID") | ts_type.isNull(), F.lit(None).cast("string"))
                 .when(_is_number(ts_type) & (number_text != ""), number_text)
                 .otherwise(F.try_variant_get(v, "$.timestamp", "string")))
    data = F.coalesce(F.try_variant_get(v, "$.data", "bigint"), F.lit(0).cast("long"))
    return F.struct(reason.alias("reason"), timestamp.alias("timestamp"), data.alias("data"))


def _long_field(v: Column, path: str) -> Column:
    """A JSON integer, or a string of digits, as a long; anything else null."""
    typ = variant_type(v, path)
    text = F.try_variant_get(v, path, "string")
    return (F.when(typ == "BIGINT", F.try_variant_get(v, path, "bigint"))
            .when((typ == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("long")))


# Epoch-millisecond range a document time may take (years 1 to 9999).
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def rollup_document(text: Column | str, sent_at: Column | str, parsed: Column | str | None = None) -> Column:
    """Decode one rollup message into a stored document ``(doc_time, ts, v, tags)``.

    ``parsed`` is the :func:`one_json_value` of ``text``, if the caller has it as a column. Without it, Spark parses the text
    again for nearly every use of a field.

    Unreadable JSON gives null ``ts``/``v`` tagged ``_jsonparsefailure``; a missing
    or unreadable ``ts``, or one that no timestamp can hold, takes the message's send time as ``doc_time`` and is
    tagged ``_dateparsefailure``.
    """
    v = one_json_value(_c(text)) if parsed is None else _c(parsed)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    ts = F.when(is_object, _long_field(v, "$.ts"))
    time = F.when(ts.between(_MIN_MS, _MAX_MS), F.timestamp_millis(F.when(ts.between(_MIN_MS, _MAX_MS), ts)))
    val = F.when(is_object, _long_field(v, "$.v"))
    json_tags = F.when(is_object, F.array().cast("array<string>")).otherwise(F.array(F.lit("_jsonparsefailure")))
    tags = F.when(time.isNull(), F.array_append(json_tags, F.lit("_dateparsefailure"))).otherwise(json_tags)
    tags = F.when(F.size(tags) > 0, tags)
    doc_time = F.coalesce(time, _c(sent_at))
    return F.struct(doc_time.alias("doc_time"), ts.alias("ts"), val.alias("v"), tags.alias("tags"))


def rollup_message(ts: Column | str, v: Column | str) -> Column:
    """``{"ts":<epoch ms>,"v":<v>}`` -- the rollup topic's message text."""
    return F.to_json(F.struct(F.unix_millis(_c(ts)).alias("ts"), _c(v).alias("v")), {"ignoreNullFields": "false"})


def reading_message(timestamp_text: Column | str, data: Column | str) -> Column:
    """``{"timestamp":"...","data":N}`` -- a wire reading's message text."""
    return F.to_json(F.struct(_c(timestamp_text).alias("timestamp"), _c(data).alias("data")),
                     {"ignoreNullFields": "false"})


def decode_json(df, schema, column: str = "value", mode: str = "FAILFAST", keep: tuple[str, ...] = ()):
    """Turn a column of JSON messages into typed columns with a declared schema (missing fields are null).

    ``FAILFAST`` stops the job on a malformed message; ``PERMISSIVE`` gives nulls.
    """
    parsed = F.from_json(F.col(column).cast("string"), schema, {"mode": mode})
    return df.select(*keep, parsed.alias("_j")).select(*keep, "_j.*")


def encode_json(df, epoch_ms_cols: tuple[str, ...] = (), value: str = "value"):
    """Turn each row into one JSON message ``value``; timestamp columns in ``epoch_ms_cols`` go out as epoch ms."""
    cols = [F.unix_millis(F.col(c)).alias(c) if c in epoch_ms_cols else F.col(c) for c in df.columns]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(value))
