"""Each streaming job, run over the landed tables to completion, equals its batch form."""

from pyspark.sql import functions as F

from airlens.operators import alerts, live, messages, summaries
from airlens.plans import csv_jobs, stream_jobs
from airlens.sources.tables import ARCHIVE, MESSAGES, SCHEMAS, read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS)


def test_alert_stream(spark, data_dir):
    records = messages.history_records(*_inputs(spark, data_dir))
    batch = alerts.as_json(summaries.in_band(records), keep=messages.POSITION)
    streamed = stream_jobs.pm25_alert_stream(spark, data_dir)
    _same(streamed.select(*batch.columns), batch)
    republished = stream_jobs.alert_republish_stream(spark, data_dir)
    _same(republished, alerts.as_messages(batch))


def test_live_streams(spark, data_dir):
    readings = messages.live_readings(*_inputs(spark, data_dir))
    _same(stream_jobs.live_pm25_alert_stream(spark, data_dir), live.pm25_readings(readings).where(live.is_in_band()))
    windows = live.hourly_windows(readings)
    _same(stream_jobs.live_hourly_pm25_windows(spark, data_dir).select(*windows.columns), windows)


def test_history_csv_stream(spark, data_dir):
    batch = csv_jobs.history_csv_normalize(spark, data_dir)
    _same(stream_jobs.history_csv_stream(spark, data_dir).select(*batch.columns), batch)


def test_archive_upsert(spark, data_dir):
    prior = read_table(spark, data_dir, ARCHIVE)
    decoded = messages.history_records(*_inputs(spark, data_dir)).drop("timestamp", "schema_id")
    expected = prior.join(decoded.select(*messages.POSITION), messages.POSITION, "left_anti").unionByName(decoded)
    got = stream_jobs.archive_upsert_load(spark, data_dir)
    _same(got, expected.select(*got.columns))
    assert got.groupBy(*messages.POSITION).count().where(F.col("count") > 1).count() == 0
