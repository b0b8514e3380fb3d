"""The analysis-ready daily table: one typed row per day, country, city and specie.

The raw archive spells labels in several ways, repeats records, and holds values that are no
numbers or contradict each other. Usable rows are brought together under one spelling; the
others are set aside with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.numbers import numeric_value, trimmed
from airlens.operators.summaries import STATISTICS, iso_day, nfc_trimmed, violated_rules

CELL = ["date", "country", "city", "specie"]


def unusable_reason() -> Column:
    """Why an archive row can't be used: ``date``, ``number``, or the first rule that its
    statistics break. Null for usable rows."""
    no_number = F.lit(False)
    for c in STATISTICS:
        no_number = no_number | numeric_value(c).isNull()
    return F.when(iso_day("date").isNull(), "date").when(no_number, "number").otherwise(F.get(F.array_compact(violated_rules()), F.lit(0)))


def quarantined(archive: DataFrame) -> DataFrame:
    """The unusable archive rows as they are, each with its ``reason``."""
    return archive.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())


def curated(archive: DataFrame) -> DataFrame:
    """One row per cell with a usable archive row: the statistics of the one with the largest
    count (of equal ones, the highest offset, then the lowest partition and topic), and the
    number of usable rows as ``sources``. With the quarantined rows, these add up to the archive.

    Each map task reduces its rows to one per cell before the shuffle. City names are normalised
    once for each spelling."""
    usable = archive.where(unusable_reason().isNull())
    names = usable.select("city").distinct().withColumn("name", nfc_trimmed(F.col("city")))
    values = F.struct(*[numeric_value(c).alias(c) for c in STATISTICS])
    best = F.struct(-numeric_value("count"), -F.col("offset"), "partition", "topic")
    return (usable.join(names, "city", "left")
            .groupBy(iso_day("date").alias("date"), "country", F.col("name").alias("city"), F.lower(trimmed("specie")).alias("specie"))
            .agg(F.min_by(values, best).alias("v"), F.count("*").alias("sources"))
            .select(*CELL, *[f"v.{c}" for c in STATISTICS], "sources"))
