"""Forecasts from live readings, and how far the feed's own miss, against plain Python."""

import datetime as dt
import json
import os
import re

import numpy as np
import pytest

from airlens.operators import live
from airlens.plans import message_jobs

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")
number = lambda x: float(x) if x is not None and NUMBER.fullmatch(x) else None
READING = "partition int, offset long, message_time timestamp, reading_time timestamp, city string, pm25 string, h string, t string, w string"


def test_next_hour_equals_numpy(spark):
    data_dir, kept = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), {}
    for x in sorted(message_jobs.live_message_decode(spark, data_dir).where("reading_time is not null").collect(),
                    key=lambda x: (x.message_time, -x.partition, x.offset)):
        values = [number(x[c]) for c in live.WEATHER]
        if None not in values:
            kept[x.city, x.reading_time] = values
    hour = dt.timedelta(hours=1)
    pairs = [(v, kept[c, t + hour][0]) for (c, t), v in kept.items() if (c, t + hour) in kept]
    weights = np.linalg.lstsq(np.array([[*v, 1] for v, _ in pairs]), np.array([y for _, y in pairs]), rcond=None)[0]
    latest = {}
    for (city, time), values in sorted(kept.items()):
        latest[city] = (time, values)
    found = message_jobs.live_next_hour_forecast(spark, data_dir).collect()
    assert len(found) == len(latest) and pairs
    for x in found:
        time, values = latest[x.city]
        assert (x.reading_time, x.forecast_time, x.pm25) == (time, time + hour, values[0])
        assert x.forecast_pm25 == pytest.approx(np.array([*values, 1]) @ weights, rel=1e-6)


def test_no_forecast_without_a_unique_fit(spark):
    start = dt.datetime(2021, 1, 1)
    rows = [(0, i, start, start + dt.timedelta(hours=i), "A", str(i * i % 7), str(i % 3), "5", str(i % 5)) for i in range(40)]
    assert live.forecast_next_hour(spark.createDataFrame(rows, READING)).count() == 0
    assert live.forecast_next_hour(spark.createDataFrame([], READING)).count() == 0
    varied = [(*x[:7], str(x[1] * x[1] % 11), x[8]) for x in rows]
    assert live.forecast_next_hour(spark.createDataFrame(varied, READING)).count() == 1
