"""Values of the publishing, reconciling and scoring jobs, recomputed row by row."""

import os
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from airlens.functions.avro import decode_frame
from airlens.operators import history_csv, live
from airlens.operators.messages import topic_layouts
from airlens.plans import csv_jobs, message_jobs


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_csv_line_is_published_or_rejected(spark, data_dir, tmp_path):
    topic, rejects = str(tmp_path / "topic"), str(tmp_path / "rejects")
    published = csv_jobs.history_csv_ingest(spark, data_dir, topic, rejects)
    lines = table(spark, data_dir, "aq_history_csv")
    assert rows(published) == rows(published) == rows(spark.read.parquet(topic))
    assert rows(spark.read.parquet(rejects)) == rows(history_csv.rejects(lines))
    data_lines = lines.where("line_no > 1 and regexp_replace(line, '\\r$', '') <> ''").count()
    assert published.count() + spark.read.parquet(rejects).count() == data_lines
    assert published.select("key").distinct().count() == published.count()


def test_schema_version_usage(spark, data_dir):
    layouts = topic_layouts(table(spark, data_dir, "aq_schemas"), ["airq.history", "airq.live"])
    seen = defaultdict(dict)
    for m in table(spark, data_dir, "aq_messages").collect():
        sid, reason, _ = decode_frame(m.value, layouts.get(m.topic, {}))
        if reason is None:
            seen[m.topic, sid][m.partition, m.offset] = m.timestamp
    expected = [(*key, len(x), min(x.values()), max(x.values()), min(o for _, o in x), max(o for _, o in x))
                for key, x in seen.items()]
    assert rows(message_jobs.schema_version_usage(spark, data_dir)) == sorted(expected, key=repr)


def test_reconcile(spark):
    live_daily = spark.createDataFrame(
        [("2021-07-01", "A", 50.0), ("2021-07-02", "A", 60.0), ("2021-07-01", "B", 7.0)], "date string, city string, median double")
    archive = spark.createDataFrame(
        [("t", 0, i, day, country, city, specie, median) for i, (day, country, city, specie, median) in enumerate([
            ("2021-07-01", "TR", "A", "pm25", "40"), ("2021-07-01", "CL", "A", "pm25", "45"), ("2021-07-01", "TR", "A", "pm10", "9"),
            ("2021-07-01", "TR", "A", "pm25", "-"), ("2021-07-02", "TR", "B", "pm25", "1"), ("bad", "TR", "A", "pm25", "1")])],
        "topic string, partition int, offset long, date string, country string, city string, specie string, median string")
    found = live.reconcile(live_daily.selectExpr("cast(date as date) date", "city", "median"), archive).collect()
    assert [(str(x.date), *x[1:]) for x in found] == [("2021-07-01", "A", 50.0, 42.5, 2, 7.5)]
