"""Structured Streaming jobs over the topics, the feed and the CSV landing folder.

Every job needs a checkpoint location: a restart on the same checkpoint resumes
after the last committed micro-batch and adds nothing again, while a new checkpoint
replays from the earliest input. Sinks written from ``foreachBatch`` write each
batch into a folder of its own with overwrite, named by the query and the batch number:
a batch replayed after a failure replaces its own output instead of appending it twice,
and another query on the same table adds to it.

Positions landed twice count once. Alerts and scores keep the offsets seen as intervals
(``positions``); the hourly windows keep a key for each position. The archive is a table of
snapshots (``sinks.snapshots``), which a batch changes in one step.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airlens.operators import alerts, feed, history_csv, live, messages, model, summaries
from airlens.operators.messages import HISTORY_FIELDS, HISTORY_TOPIC, POSITION
from airlens.sinks import snapshots
from airlens.streaming.positions import first_deliveries

BATCH_DIR = "batch_id"


def _batch_path(root: str, batch: DataFrame, batch_id: int) -> str:
    """The folder of a micro-batch. A query keeps its id when it restarts on its checkpoint."""
    return os.path.join(root, f"{BATCH_DIR}={_query_id(batch)}-{batch_id}")


def _query_id(batch: DataFrame) -> str:
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything a ``foreachBatch`` sink wrote under ``root``, without the batch column.

    With a ``schema``, a sink that has not written anything yet reads as empty.
    """
    reader = spark.read.option("mergeSchema", "true")
    if schema:
        reader = reader.schema(schema + f", {BATCH_DIR} string")
    try:
        df = reader.parquet(root)
    except AnalysisException as error:
        if schema is None or not _missing(error):
            raise
        return spark.createDataFrame([], schema)
    return df.drop(BATCH_DIR)


def _start(writer, checkpoint: str, available_now: bool, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- history alerts


def alert_stream(messages_stream: DataFrame, schemas: DataFrame) -> DataFrame:
    """Unhealthy PM2.5 days of the history topic as JSON alerts, one per position."""
    hist = messages_stream.where(F.col("topic") == HISTORY_TOPIC).drop("key")
    decoded = messages.decode(hist, messages.topic_layouts(schemas, [HISTORY_TOPIC]), HISTORY_FIELDS)
    unhealthy = F.col("reason").isNull() & summaries.is_in_band()
    return first_deliveries(alerts.as_json(decoded.withColumn("unhealthy", unhealthy), keep=[*POSITION, "unhealthy"]),
                            F.col("unhealthy")).drop("unhealthy")


def deliver_alerts(messages_stream: DataFrame, schemas: DataFrame, table: str, checkpoint: str,
                   console_rows: int = 20, available_now: bool = False,
                   trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch of alerts to the alert table and print it to the console.

    The batch is read once (persisted) for both sinks.
    """
    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(_batch_path(table, batch, batch_id))
            batch.show(console_rows, truncate=False)
        finally:
            batch.unpersist()

    stream = alert_stream(messages_stream, schemas)
    return _start(stream.writeStream.foreachBatch(both), checkpoint, available_now, trigger)


def republish_alerts(messages_stream: DataFrame, schemas: DataFrame, checkpoint: str,
                     path: str | None = None, topic: str = "unhealthyPM25", fmt: str = "parquet",
                     available_now: bool = False, trigger: str | None = None, **options: str) -> StreamingQuery:
    """Publish the JSON alerts as messages (null key, UTF-8 value) on a second topic.

    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` publishes to a broker; the default
    lands the messages as Parquet files, whose sink commits exactly once per batch.
    """
    out = alerts.as_messages(alert_stream(messages_stream, schemas), topic)
    writer = out.writeStream.format(fmt).options(**options)
    if fmt == "kafka":
        writer = writer.option("topic", topic)
    else:
        writer = writer.option("path", path)
    return _start(writer, checkpoint, available_now, trigger)


def score_summaries(messages_stream: DataFrame, schemas: DataFrame, archive: DataFrame, model_path: str, table: str,
                    checkpoint: str, available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Estimate the median of each PM2.5 summary that newly arrives on the history topic.

    The saved model is loaded when the stream starts and never fitted again. Positions that the
    archive holds are left out; each batch looks only for its own among them.
    """
    fitted = PipelineModel.load(model_path)
    hist = messages_stream.where(F.col("topic") == HISTORY_TOPIC).drop("key")
    decoded = messages.decode(hist, messages.topic_layouts(schemas, [HISTORY_TOPIC]), summaries.SUMMARY_FIELDS)
    arrived = first_deliveries(decoded.select(*POSITION, "reason", *summaries.SUMMARY_FIELDS),
                               F.col("reason").isNull() & (F.col("specie") == "pm25")).drop("reason")

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            held = archive.select(*POSITION).join(batch.select(*POSITION), POSITION, "left_semi")
            (model.score_records(fitted, batch.join(held, POSITION, "left_anti"))
             .write.mode("overwrite").parquet(_batch_path(table, batch, batch_id)))
        finally:
            batch.unpersist()

    return _start(arrived.writeStream.foreachBatch(score), checkpoint, available_now, trigger)


# ---------------------------------------------------------------- live topic


def live_alerts(messages_stream: DataFrame, schemas: DataFrame, path: str, checkpoint: str,
                available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Unhealthy live PM2.5 readings, one row per position, to a Parquet sink."""
    readings = messages.live_readings(messages_stream, schemas, dedup=False)
    out = first_deliveries(live.pm25_readings(readings), live.is_in_band())
    return _start(out.writeStream.format("parquet").option("path", path), checkpoint,
                  available_now, trigger)


WINDOW_COLUMNS = "city string, window_start timestamp, readings bigint, mean_pm25 double, max_pm25 double"


def hourly_windows(messages_stream: DataFrame, schemas: DataFrame, table: str, checkpoint: str,
                   available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Hourly PM2.5 windows per city, updated whenever a reading arrives, however late.

    Update mode emits each changed window's full current value; each micro-batch
    upserts those into a table keyed by (city, window_start) and partitioned by the
    window's UTC day, rewriting only the days it touches. Window state is one row per
    city and hour.
    """
    readings = messages.live_readings(messages_stream, schemas, dedup=False)
    windows = live.hourly_windows(readings.dropDuplicates(POSITION))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", live.utc_day(F.col("window_start"))).persist()
        try:
            upsert_rows(batch.sparkSession, rows, table, ["city", "window_start"], ["day"])
        finally:
            rows.unpersist()

    return _start(windows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint,
                  available_now, trigger)


def latest_windows(spark: SparkSession, table: str) -> DataFrame:
    """The current value of every hourly window written by ``hourly_windows``."""
    try:
        rows = spark.read.parquet(table)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], WINDOW_COLUMNS)
    return rows.select("city", "window_start", "readings", "mean_pm25", "max_pm25")


# ---------------------------------------------------------------- feed


def feed_readings(responses_stream: DataFrame, readings_path: str, rejects_path: str,
                  checkpoint: str, available_now: bool = False,
                  trigger: str | None = None) -> StreamingQuery:
    """Turn newly captured responses into live readings; quarantine bad ones with a reason."""
    parsed = feed.parse(responses_stream)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reason").isNull())
             .select("fetch_id", "fetched_at", "timestamp", "city", "pm25", "h", "t", "w")
             .write.mode("overwrite").parquet(_batch_path(readings_path, batch, batch_id)))
            (batch.where(F.col("reason").isNotNull())
             .select("fetch_id", "city", "fetched_at", "http_status", "reason", "payload")
             .write.mode("overwrite").parquet(_batch_path(rejects_path, batch, batch_id)))
        finally:
            batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(split), checkpoint, available_now, trigger)


def land_feed_polls(spark: SparkSession, url: str, cities: list[str], path: str, checkpoint: str,
                    interval_seconds: float = 30, partitions: int = 4,
                    available_now: bool = False) -> StreamingQuery:
    """Poll every city once per round and land the raw responses as Parquet.

    ``cities`` is the watch list (for instance the polled rows of the city list); each
    round fetches them in ``partitions`` parallel tasks. Landed responses are what
    ``feed_readings`` streams and parses, so a bad body never stops the polling.
    """
    import json

    from airlens.sources.feed_stream import FeedSource

    spark.dataSource.register(FeedSource)
    polls = (spark.readStream.format(FeedSource.name()).option("url", url)
             .option("cities", json.dumps(cities)).option("interval_seconds", str(interval_seconds))
             .option("partitions", str(partitions)).load())
    return _start(polls.writeStream.format("parquet").option("path", path), checkpoint, available_now,
                  None if available_now else f"{interval_seconds} seconds")


# ---------------------------------------------------------------- CSV landing folder


def csv_files(spark: SparkSession, folder: str, base: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of CSV files landing in a folder, split like any text file.

    Rows are ``(file_name, block, line)`` as ``history_csv.file_lines`` reads them in
    batch; ``history_csv.number_lines`` numbers them per micro-batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return history_csv.with_file_names(reader.load(folder), base)


def written_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the files that ``sinks.tables.write_files`` wrote, as ``csv_files`` does.

    A file may have several parts, so a micro-batch takes all that have landed.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").schema("value string, file_name string")
    return history_csv.with_file_names(reader.load(folder))


def ingest_csv(lines_stream: DataFrame, rows_path: str, rejects_path: str, checkpoint: str,
               available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Bind each landed file's lines by its own header; write rows and rejects per batch.

    A micro-batch always holds whole files, so every line meets its file's header.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = history_csv.parse(history_csv.number_lines(batch)).persist()
        try:
            (parsed.where(F.col("reason").isNull())
             .select("file_name", "line_no", *history_csv.FIELDS)
             .write.mode("overwrite").parquet(_batch_path(rows_path, batch, batch_id)))
            (parsed.where(F.col("reason").isNotNull())
             .select("file_name", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(_batch_path(rejects_path, batch, batch_id)))
        finally:
            parsed.unpersist()

    return _start(lines_stream.writeStream.foreachBatch(split), checkpoint, available_now, trigger)


# ---------------------------------------------------------------- archive upsert

ARCHIVE_COLUMNS = POSITION + summaries.SUMMARY_FIELDS + ["station"]
ARCHIVE_PARTITIONS = ["topic", "partition", "block"]
ARCHIVE_BLOCK = 1 << 20


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("offset") / ARCHIVE_BLOCK))


def create_archive(prior: DataFrame, path: str) -> None:
    """Write an existing archive table as the first snapshot of a new one, partitioned by topic,
    topic partition and offset block. ``prior`` has one row per position."""
    if snapshots.last_number(prior.sparkSession, path) is not None:
        raise FileExistsError(f"there is an archive at {path}")
    upsert_batch(prior, path)


def read_archive(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The archive as of a snapshot, by default the latest, with all columns it has by then."""
    return snapshots.read(spark, path, number).drop("block")


def _pending(path: str) -> str:
    return path.rstrip("/") + "_pending"


def _overwrite(rows: DataFrame, path: str, partitions: list[str]) -> None:
    # One file per rewritten partition: partitions are bounded (an offset block, a day).
    (rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def finish_upserts(spark: SparkSession, path: str, partitions: list[str]) -> None:
    """Repeat the last overwrite of a table if the job stopped within it. Its rows were
    written beside the table before, so none are lost."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(_pending(path))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return
    names = {x.getPath().getName() for x in files.listStatus(folder)}
    for name in sorted(x for x in names if not x.endswith(".done") and f"{x}.done" not in names):
        written = f"{_pending(path)}/{name}"
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(written, "_SUCCESS")):
            _overwrite(spark.read.parquet(written), path, partitions)
        files.create(spark._jvm.org.apache.hadoop.fs.Path(f"{written}.done")).close()


def upsert_rows(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                partitions: list[str]) -> None:
    """Upsert ``batch`` into the Parquet table at ``path`` on ``keys``.

    The table is partitioned by ``partitions`` (columns the batch carries). Only the
    partitions the batch touches are rewritten: their current rows minus the batch's
    keys, plus the batch, with dynamic partition overwrite; the join on the partition
    columns prunes the read to those partitions. The merged rows are first written beside
    the table, and a job that stops while it overwrites takes them from there when it runs
    again. The table is read with the
    batch's columns plus its own, so a new column appears with nulls in older rows. A
    batch replayed after a failure gives the same table.
    """
    finish_upserts(spark, path, partitions)
    try:
        existing = spark.read.parquet(path).schema
    except AnalysisException as error:
        if not _missing(error):
            raise
        batch.repartition(*partitions).write.mode("overwrite").partitionBy(*partitions).parquet(path)
        return
    names = set(batch.columns)
    schema = StructType(list(batch.schema.fields) + [f for f in existing.fields if f.name not in names])
    current = spark.read.schema(schema).parquet(path)
    touched = batch.select(*partitions).distinct()
    kept = (current.join(touched, partitions, "left_semi")
            .join(batch.select(*keys), keys, "left_anti"))
    written = f"{_pending(path)}/{time.time_ns()}"
    kept.unionByName(batch, allowMissingColumns=True).write.parquet(written)
    finish_upserts(spark, path, partitions)
    folder = spark._jvm.org.apache.hadoop.fs.Path(written)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.delete(folder, True)
    files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{written}.done"), False)


def upsert_batch(batch: DataFrame, path: str, load: str | None = None, number: int = 0) -> int:
    """Upsert decoded records into the archive on (topic, partition, offset), as a layer over
    the offset blocks the batch touches (see ``snapshots.upsert``)."""
    return snapshots.upsert(_with_block(batch), path, POSITION, ARCHIVE_PARTITIONS, load, number)


def archive_messages(messages_stream: DataFrame, schemas: DataFrame, path: str, rejects_path: str,
                     checkpoint: str, available_now: bool = False,
                     trigger: str | None = None) -> StreamingQuery:
    """Decode history messages and upsert them into the archive; quarantine the rest.

    Records are decoded into every field any registered history schema declares, so a
    field added by a new schema version arrives as a new archive column.
    """
    layouts = messages.topic_layouts(schemas, [HISTORY_TOPIC])
    fields = messages.record_fields(layouts[HISTORY_TOPIC])
    hist = messages_stream.where(F.col("topic") == HISTORY_TOPIC).drop("key")
    decoded = messages.decode(hist, layouts, fields)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
             .write.mode("overwrite").parquet(_batch_path(rejects_path, batch, batch_id)))
            good = messages.dedup_positions(batch.where(F.col("reason").isNull()).select(*POSITION, *fields)).persist()
            upsert_batch(good, path, _query_id(batch), batch_id)
            good.unpersist()
        finally:
            batch.unpersist()

    return _start(decoded.writeStream.foreachBatch(load), checkpoint, available_now, trigger)
