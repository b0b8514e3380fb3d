"""Jobs over landed topic messages (``aq_messages``) and the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import live, messages
from airlens.sources import registry
from airlens.sources.tables import ARCHIVE, MESSAGES, SCHEMAS, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-topic positions decoded to daily-summary records."""
    return messages.history_records(*_inputs(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of any topic whose value cannot be decoded, with the reason."""
    return messages.rejects(*_inputs(spark, data_dir))


def live_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-topic positions decoded to live readings."""
    return messages.live_readings(*_inputs(spark, data_dir)).select(
        "topic", "partition", "offset", "message_time", "timestamp", "reading_time",
        "city", "pm25", "h", "t", "w")


def latest_schema_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry subject's latest schema version."""
    return registry.latest_per_subject(read_table(spark, data_dir, SCHEMAS))


def topic_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets, redeliveries and gaps."""
    return messages.position_audit(read_table(spark, data_dir, MESSAGES))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions created earlier than what their partition had already reached."""
    return messages.late(read_table(spark, data_dir, MESSAGES))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: null, malformed and reused message keys."""
    return messages.key_audit(read_table(spark, data_dir, MESSAGES))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and schema id: decoded positions and their time and offset span."""
    return messages.schema_usage(*_inputs(spark, data_dir))


def live_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent live reading per city."""
    return live.latest_per_city(messages.live_readings(*_inputs(spark, data_dir)))


def live_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live PM2.5 readings summarised per city and UTC day."""
    return live.daily_summary(messages.live_readings(*_inputs(spark, data_dir)))


def live_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's PM2.5 forecast for the hour after its latest live reading."""
    return live.forecast_next_hour(messages.live_readings(*_inputs(spark, data_dir)))


def live_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily PM2.5 medians against the archived history of the same city and day."""
    daily = live.daily_summary(messages.live_readings(*_inputs(spark, data_dir)))
    return live.reconcile(daily, read_table(spark, data_dir, ARCHIVE))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (registered as views under their names).

LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT DISTINCT subject, version, schema_id, "schema" FROM aq_schemas s
WHERE version = (SELECT max(version) FROM aq_schemas t WHERE t.subject = s.subject)
"""

TOPIC_POSITION_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS positions, count(*) AS deliveries,
       count(DISTINCT "offset") FILTER (WHERE n > 1) AS redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps
FROM (SELECT *, count(*) OVER (PARTITION BY topic, "partition", "offset") AS n FROM aq_messages)
GROUP BY ALL
"""

LATE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM aq_messages),
r AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM p)
SELECT topic, "partition", "offset", "timestamp", reached,
       epoch_us(reached) - epoch_us("timestamp") AS lag_us
FROM r WHERE "timestamp" < reached
"""

MESSAGE_KEY_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM aq_messages)
SELECT topic, count(*) AS positions, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "key" IS NOT NULL AND NOT coalesce(regexp_full_match(
           TRY_CAST("key" AS VARCHAR),
           '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)) AS malformed_keys,
       (SELECT count(*) FROM (SELECT "key" FROM p q WHERE q.topic = p.topic AND "key" IS NOT NULL
                              GROUP BY "key" HAVING count(*) > 1)) AS reused_keys
FROM p GROUP BY topic
"""
