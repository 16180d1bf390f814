"""Durations given as text ("1 second", "2 hours", "500 ms") or integers of milliseconds."""

from __future__ import annotations

import re

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def to_ms(duration: str | int) -> int:
    """Milliseconds in a duration such as ``"1 second"`` or ``"2 hours"``."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"unrecognised duration: {duration!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]
