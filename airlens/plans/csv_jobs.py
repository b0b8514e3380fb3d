"""Jobs over landed history CSV lines (``aq_history_csv``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import history_csv
from airlens.session import fresh_dir
from airlens.sinks.tables import publish, write_table
from airlens.sources.tables import ARCHIVE, HISTORY_CSV, SCHEMAS, read_table


def history_csv_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines as nine-field daily summaries, bound by header name."""
    return history_csv.normalize(read_table(spark, data_dir, HISTORY_CSV))


def history_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV data lines that cannot become a daily summary, with the reason."""
    return history_csv.rejects(read_table(spark, data_dir, HISTORY_CSV))


def history_csv_ingest(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                       rejects_dir: str | None = None, kafka: dict[str, str] | None = None) -> DataFrame:
    """Publishes accepted CSV lines as keyed, framed Avro history messages.

    Messages are written to ``topic_dir`` and, with ``kafka`` options, sent to their topic.
    Rejected lines go to ``rejects_dir`` with their reason. Returns the published messages.
    """
    lines = history_csv.parsed_once(read_table(spark, data_dir, HISTORY_CSV))
    write_table(history_csv.rejected(lines), rejects_dir or fresh_dir(spark, "history-rejects"))
    messages = history_csv.to_messages(history_csv.accepted(lines), read_table(spark, data_dir, SCHEMAS))
    return publish(messages.select("file_name", "line_no", "topic", "key", "value"),
                   topic_dir or fresh_dir(spark, "history-topic"), kafka)


def history_delta_load(spark: SparkSession, data_dir: str, delta_dir: str | None = None,
                       rejects_dir: str | None = None) -> DataFrame:
    """What landed CSV files add to the archive, told apart as new and corrected days.

    Written to ``delta_dir``; rejected lines go to ``rejects_dir`` with their reason. Once the
    archive holds the delta, the same files give none.
    """
    lines = history_csv.parsed_once(read_table(spark, data_dir, HISTORY_CSV))
    write_table(history_csv.rejected(lines), rejects_dir or fresh_dir(spark, "history-rejects"))
    delta = history_csv.delta(history_csv.accepted(lines), read_table(spark, data_dir, ARCHIVE))
    path = delta_dir or fresh_dir(spark, "history-delta")
    write_table(delta, path)
    return spark.read.schema(delta.schema).parquet(path)
