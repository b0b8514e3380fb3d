"""PM2.5 alerts: unhealthy daily summaries as JSON text or Avro bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.avro import encode_record
from airlens.sources import registry

SUMMARY_FIELDS = ["date", "country", "city", "specie", "count", "min", "max", "median", "variance"]
ALERT_TOPIC = "airq.alerts"


def as_json(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each summary as one compact JSON object of its nine text fields, in wire order."""
    keep = keep or []
    return df.select(*keep, F.to_json(F.struct(*SUMMARY_FIELDS)).alias("value"))


def as_avro(df: DataFrame, schemas: DataFrame, keep: list[str] | None = None,
            version: int = 1) -> DataFrame:
    """Each summary as the unframed Avro body of the alert record."""
    keep = keep or []
    _, layout = registry.layout_of(schemas, registry.subject_of(ALERT_TOPIC), version)
    return df.select(*keep, encode_record(layout).alias("value"))


def as_messages(alerts: DataFrame, topic: str = "unhealthyPM25") -> DataFrame:
    """JSON alerts as topic messages: a null key and the UTF-8 bytes of the text."""
    return alerts.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"))
