"""Streaming jobs run to completion over the landed tables.

Each job streams its input table from the data folder, runs every available
micro-batch (``availableNow``) with a fresh checkpoint under the session's checkpoint
directory, and returns what the sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import messages, model, summaries
from airlens.operators.live import utc_day
from airlens.session import fresh_dir, stored
from airlens.sinks import snapshots
from airlens.sinks.tables import write_files
from airlens.sources.tables import ARCHIVE, FEED_RESPONSES, HISTORY_CSV, MESSAGES, SCHEMAS, read_table, stream_table
from airlens.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def pm25_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON alerts of unhealthy PM2.5 days, delivered to the alert table and the console."""
    table, checkpoint = fresh_dir(spark, "unhealthy_pm25"), fresh_dir(spark, "alerts-checkpoint")
    _run(jobs.deliver_alerts(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS),
                             table, checkpoint, available_now=True))
    return jobs.read_batches(spark, table, "topic string, partition int, offset bigint, value string")


def alert_republish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON alerts republished as messages of topic unhealthyPM25."""
    path, checkpoint = fresh_dir(spark, "unhealthyPM25"), fresh_dir(spark, "republish-checkpoint")
    _run(jobs.republish_alerts(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS),
                               checkpoint, path=path, available_now=True))
    return spark.read.parquet(path)


def live_pm25_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy live PM2.5 readings as they arrive on the live topic."""
    path, checkpoint = fresh_dir(spark, "live-alerts"), fresh_dir(spark, "live-alerts-checkpoint")
    _run(jobs.live_alerts(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS),
                          path, checkpoint, available_now=True))
    return spark.read.parquet(path)


def live_hourly_pm25_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 windows per city from the live topic."""
    table, checkpoint = fresh_dir(spark, "hourly"), fresh_dir(spark, "hourly-checkpoint")
    _run(jobs.hourly_windows(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS),
                             table, checkpoint, available_now=True))
    return jobs.latest_windows(spark, table)


def live_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings of newly captured feed responses."""
    readings, rejects = fresh_dir(spark, "feed-readings"), fresh_dir(spark, "feed-rejects")
    _run(jobs.feed_readings(stream_table(spark, data_dir, FEED_RESPONSES), readings, rejects,
                            fresh_dir(spark, "feed-checkpoint"), available_now=True))
    return jobs.read_batches(spark, readings, "fetch_id bigint, fetched_at timestamp, timestamp string, "
                             "city string, pm25 string, h string, t string, w string")


def history_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries of history CSV files as they land in a folder, bound by each file's header."""
    landing, rows = fresh_dir(spark, "csv-landing"), fresh_dir(spark, "csv-rows")
    write_files(read_table(spark, data_dir, HISTORY_CSV), landing)
    _run(jobs.ingest_csv(jobs.written_files(spark, landing), rows, fresh_dir(spark, "csv-rejects"),
                         fresh_dir(spark, "csv-checkpoint"), available_now=True))
    return jobs.read_batches(spark, rows, "file_name string, line_no int, date string, country string, "
                             "city string, specie string, count string, min string, max string, "
                             "median string, variance string")


def archive_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after loading the history topic into it, upserting on position."""
    path = fresh_dir(spark, "airquality")
    jobs.create_archive(read_table(spark, data_dir, ARCHIVE), path)
    _run(jobs.archive_messages(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS),
                               path, fresh_dir(spark, "archive-rejects"),
                               fresh_dir(spark, "archive-checkpoint"), available_now=True))
    return jobs.read_archive(spark, path).select(*jobs.ARCHIVE_COLUMNS)


def archive_snapshots(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The archive after loading the history topic month by month: a row for each snapshot.

    Months go by the messages' UTC timestamps, earliest first, and each is loaded once. All
    snapshots stay readable; the unhealthy days are counted on each after the last load.
    """
    path = path or fresh_dir(spark, "airquality")
    if snapshots.last_number(spark, path) is None:
        jobs.create_archive(read_table(spark, data_dir, ARCHIVE), path)
    records = messages.history_records(read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS))
    month = utc_day(F.col("timestamp")).cast("string").substr(1, 7)
    records = stored(records.select(month.alias("month"), *messages.POSITION, *messages.HISTORY_FIELDS), "history-records")
    for x in records.select("month").distinct().orderBy("month").collect():
        jobs.upsert_batch(records.where(F.col("month") == x.month).drop("month"), path, load=x.month)
    counts = []
    for number in range(snapshots.last_number(spark, path) + 1):
        rows = jobs.read_archive(spark, path, number).agg(
            F.count("*").alias("rows"), F.count_if(F.coalesce(summaries.is_in_band(), F.lit(False))).alias("unhealthy")).first()
        before = counts[-1][2] if counts else 0
        counts.append((number, snapshots.snapshot(spark, path, number).label, rows["rows"], rows["rows"] - before, rows["unhealthy"]))
    return spark.createDataFrame(counts, "snapshot int, month string, rows bigint, added bigint, unhealthy bigint")


def message_recover(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """History messages rejected only for an unknown schema id, read with the schema that fits.

    They are upserted into the archive at ``path`` at their own positions; by default that is a
    new one made from the archive table.
    """
    path = path or fresh_dir(spark, "airquality")
    if snapshots.last_number(spark, path) is None:
        jobs.create_archive(read_table(spark, data_dir, ARCHIVE), path)
    found = stored(messages.recovered(read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS)), "recovered")
    jobs.upsert_batch(found.drop("version"), path)
    return found


def summary_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated median of each PM2.5 summary that newly arrives on the history topic.

    The daily-median model is fitted on the archive and saved once; the stream only loads it.
    """
    archive, model_path = read_table(spark, data_dir, ARCHIVE), fresh_dir(spark, "median-model")
    model.fit_pipeline(archive).save(model_path)
    table = fresh_dir(spark, "scores")
    _run(jobs.score_summaries(stream_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS), archive, model_path,
                              table, fresh_dir(spark, "scores-checkpoint"), available_now=True))
    return jobs.read_batches(spark, table, "topic string, partition int, offset bigint, date string, country string, "
                             "city string, specie string, median string, prediction double")
