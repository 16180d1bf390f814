"""Event-time parsing and formatting as Spark column expressions.

Instants are compared in UTC; offsets in the input are applied, so the same
instant written at different offsets compares equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with an explicit offset: seconds, an optional fraction of
# 1 to 3 digits, then Z or +HH:MM / -HH:MM. Anything else is not an event time.
ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 instant with offset to a TIMESTAMP; null when the text is not in that form."""
    c = F.col(text) if isinstance(text, str) else text
    # Once the form is checked, Spark's native string-to-timestamp cast reads exactly
    # these instants (offsets applied, impossible dates null) and is faster than a
    # pattern-based parse.
    return F.when(c.rlike(ISO_INSTANT_RE), c.try_cast("timestamp"))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch, floored (sub-millisecond digits are dropped)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms`` (works before 1970 too)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def iso_at_offset(ts: Column | str, offset: str = "+02:00") -> Column:
    """Render an instant as yyyy-MM-ddTHH:mm:ss[.fff]+HH:MM at a fixed offset.

    The time is truncated to milliseconds; trailing zeros of the fraction are
    dropped, and the fraction disappears entirely when it is zero.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    local = F.from_utc_timestamp(F.timestamp_millis(F.unix_millis(c)), offset)
    text = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.concat(F.regexp_replace(text, r"\.?0{1,3}$", ""), F.lit(offset))


def local_day_start(ts: Column | str, tz: str) -> Column:
    """The instant the local calendar day (in ``tz``) holding ``ts`` starts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(F.date_trunc("day", F.from_utc_timestamp(c, tz)), tz)
