"""Text rendering of rows: the printed line formats and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utf8(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(_c(binary).cast("string"))


def or_null(c: Column | str) -> Column:
    """Text of a value, printing a null as the word ``null`` (as Java string concatenation does)."""
    return F.coalesce(_c(c).cast("string"), F.lit("null"))


def pair_line(key: Column | str, total: Column | str) -> Column:
    """``(key,total)`` -- the tuple rendering of a keyed total."""
    return F.concat(F.lit("("), or_null(key), F.lit(","), or_null(total), F.lit(")"))


def word_count_line(word: Column | str, frequency: Column | str) -> Column:
    """``WC word frequency`` -- the printed word-total line."""
    return F.concat(F.lit("WC "), or_null(word), F.lit(" "), or_null(frequency))


def record_line(timestamp: Column | str, data: Column | str) -> Column:
    """``Record{timestamp=..., data=...}`` -- the log rendering of a reading."""
    return F.concat(F.lit("Record{timestamp="), or_null(timestamp), F.lit(", data="), or_null(data), F.lit("}"))


def consumer_line(offset: Column | str, key: Column | str, value: Column | str) -> Column:
    """``offset = N, key = K, value = V`` -- the console consumer's line for one message."""
    return F.concat(F.lit("offset = "), or_null(offset), F.lit(", key = "), or_null(key),
                    F.lit(", value = "), or_null(value))


def csv_field(c: Column | str, sep: str = ",") -> Column:
    """One CSV field: null is empty; a field holding the separator, a quote or a line break is quoted."""
    x = _c(c).cast("string")
    needs_quotes = F.instr(x, sep) > 0
    for ch in ('"', "\n", "\r"):
        needs_quotes = needs_quotes | (F.instr(x, ch) > 0)
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(x)


def csv_line(*cols: Column | str, sep: str = ",") -> Column:
    return F.concat_ws(sep, *[csv_field(c, sep) for c in cols])
