"""Small hand-made inputs (made up for the tests) in the shapes the library reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import ENVELOPE

# Seven readings in arrival order, made up for the late rule (window 1 s, delay 1 s): the third is out of order but in
# time, the sixth comes after its window closed, the last closes all windows before it.
SEVEN_READINGS = [
    ("2024-05-02T10:30:10.250+02:00", 11),
    ("2024-05-02T10:30:11.600+02:00", 30),
    ("2024-05-02T10:30:10.700+02:00", 7),
    ("2024-05-02T10:30:11.900+02:00", 2),
    ("2024-05-02T10:30:12.400+02:00", 4),
    ("2024-05-02T10:30:10.800+02:00", 100),
    ("2024-05-02T10:30:20.000+02:00", 1),
]
SEVEN_EXPECTED = {1714638610000: 18, 1714638611000: 32, 1714638612000: 4}


def reading_json(ts: str, data) -> bytes:
    return ('{"timestamp":"%s","data":%s}' % (ts, data)).encode()


def envelope_rows(values: list[bytes | None], topic: str = "sensor-input", partition: int = 0,
                  first_offset: int = 0, keys: list[bytes | None] | None = None):
    sent = dt.datetime(2019, 3, 6, 15, 0, tzinfo=dt.timezone.utc)
    return [((keys or [None] * len(values))[i], v, topic, partition, first_offset + i,
             sent + dt.timedelta(milliseconds=i), 0) for i, v in enumerate(values)]


def envelope_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE)
