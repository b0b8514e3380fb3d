"""Operators over archived daily summaries.

The archive holds one row per history-topic position: ``topic, partition, offset``
then the nine text fields of a daily summary (and ``station`` for newer records).
Everything here is a declarative DataFrame plan: filters and projections reach the
Parquet scan, and every grouping is partially aggregated before its shuffle, so a
city that holds a large share of the rows costs no more than its share of a task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.numbers import float32_value, is_number, numeric_value, trimmed, truncated_int

POSITION = ["topic", "partition", "offset"]
SUMMARY_FIELDS = ["date", "country", "city", "specie", "count", "min", "max", "median", "variance"]
STATISTICS = ["count", "min", "max", "median", "variance"]
SPECIES = ["pm25", "pm10", "o3", "no2", "so2", "co", "temperature", "humidity", "pressure",
           "wind-speed", "dew"]

# PM2.5 bands of the alerts, in the unit of the daily medians.
UNHEALTHY_LOW = 60.0
UNHEALTHY_HIGH = 120.0


def iso_day(c: Column | str) -> Column:
    """The text as a calendar date when it is an ISO day ``YYYY-MM-DD``, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def pm25_values(archive: DataFrame, specie: str = "pm25") -> DataFrame:
    """Rows of one specie (exact label) whose median is a number, with it as ``m``."""
    return (archive.where(F.col("specie") == specie)
            .withColumn("m", numeric_value("median"))
            .where(F.col("m").isNotNull()))


def is_in_band(low: float = UNHEALTHY_LOW, high: float = UNHEALTHY_HIGH, specie: str = "pm25",
               truncate: bool = False) -> Column:
    """Whether a summary is of ``specie`` with a median in the band; see ``in_band``."""
    m = truncated_int("median") if truncate else numeric_value("median")
    return (F.col("specie") == specie) & (m > low) & (m < high)


def in_band(archive: DataFrame, low: float = UNHEALTHY_LOW, high: float = UNHEALTHY_HIGH,
            specie: str = "pm25", truncate: bool = False) -> DataFrame:
    """Rows of ``specie`` whose median lies strictly between ``low`` and ``high``.

    By default the median text is read as a number. With ``truncate`` it is read the
    way a legacy string-to-int coercion does: only plain decimals count, by their
    integer part, so 60.5 falls out and 119.9 stays in.
    """
    return archive.where(is_in_band(low, high, specie, truncate))


def severity_bands(archive: DataFrame, low: float = UNHEALTHY_LOW,
                   high: float = UNHEALTHY_HIGH) -> DataFrame:
    """PM2.5 rows labelled ``unhealthy`` (low < m < high) or ``hazardous`` (m > high)."""
    band = (F.when((F.col("m") > low) & (F.col("m") < high), "unhealthy")
            .when(F.col("m") > high, "hazardous"))
    return (pm25_values(archive).withColumn("band", band).where(F.col("band").isNotNull())
            .select(*POSITION, "date", "country", "city", "median",
                    F.col("m").alias("median_value"), "band"))


def typed(archive: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five statistics as 32-bit floats and the three categories as text."""
    keep = POSITION if keep is None else keep
    return archive.select(*keep, *[float32_value(c).alias(c) for c in STATISTICS],
                          "specie", "country", "city")


def value_audit(archive: DataFrame) -> DataFrame:
    """Per specie and statistic column: rows, empty, NaN, numeric and other values."""
    long = archive.select(
        "specie",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in STATISTICS])).alias("s"),
    ).select("specie", "s.column", "s.v")
    t = trimmed("v")
    empty = F.coalesce(t == "", F.lit(False))
    nan = F.coalesce(F.lower(t) == "nan", F.lit(False))
    numeric = is_number("v")
    flags = {"empty": empty, "nan": nan, "numeric": numeric, "other": ~empty & ~nan & ~numeric}
    return long.groupBy("specie", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c.cast("long")).alias(name) for name, c in flags.items()],
    )


def violated_rules() -> Column:
    """The consistency rules an archive row breaks, among nulls: ``order``, ``count``, ``variance``."""
    mn, md, mx = numeric_value("min"), numeric_value("median"), numeric_value("max")
    cnt, var = numeric_value("count"), numeric_value("variance")
    return F.array(
        F.when(mn.isNotNull() & md.isNotNull() & mx.isNotNull() & ~((mn <= md) & (md <= mx)), "order"),
        F.when(cnt.isNotNull() & ((cnt != F.floor(cnt)) | (cnt < 1)), "count"),
        F.when(var < 0, "variance"),
    )


def consistency_violations(archive: DataFrame) -> DataFrame:
    """One row per archive row and violated rule: ``order``, ``count`` or ``variance``."""
    return (archive.select(*POSITION, "min", "median", "max", "count", "variance",
                           F.explode(F.array_compact(violated_rules())).alias("rule"))
            .select(*POSITION, "rule", "min", "median", "max", "count", "variance"))


def repeated_records(archive: DataFrame) -> DataFrame:
    """Nine-field records (exact text) held by two or more archive positions."""
    return (archive.groupBy(*SUMMARY_FIELDS).agg(F.count(F.lit(1)).alias("positions"))
            .where(F.col("positions") >= 2))


def grain_conflicts(archive: DataFrame) -> DataFrame:
    """(date, country, city, specie) cells with several rows; distinct records and medians."""
    grain = ["date", "country", "city", "specie"]
    # Collapse identical records first, so the hot cells shuffle one row per record.
    per_record = archive.groupBy(*SUMMARY_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (per_record.groupBy(*grain).agg(
                F.sum("n").alias("rows"),
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("median").alias("medians"))
            .where(F.col("rows") >= 2))


def label_variants(archive: DataFrame, label: str, canonical: Column,
                   within: list[str] | None = None) -> DataFrame:
    """Exact labels whose canonical form another distinct exact label shares."""
    within = within or []
    counts = archive.groupBy(*within, label).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("canonical", canonical)
    w = Window.partitionBy(*within, "canonical")
    return (counts.withColumn("labels", F.count(F.lit(1)).over(w))
            .where(F.col("labels") > 1)
            .select(*within, label, "canonical", "rows"))


def specie_label_variants(archive: DataFrame) -> DataFrame:
    """Specie labels differing from another only by case or surrounding white space."""
    return label_variants(archive, "specie", F.lower(trimmed("specie")))


@F.pandas_udf(T.StringType())
def nfc_trimmed(s: pd.Series) -> pd.Series:
    """Unicode NFC form of a text without surrounding white space."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).strip())


def city_name_variants(archive: DataFrame) -> DataFrame:
    """City names differing from another in the same country only by composition or spaces.

    Only distinct (country, city) pairs reach the Python normaliser, never archive rows.
    """
    return label_variants(archive, "city", nfc_trimmed(F.col("city")), within=["country"])


def unknown_cities(archive: DataFrame, cities: DataFrame) -> DataFrame:
    """Archive (country, city) pairs with no exact match in the city list."""
    pairs = archive.groupBy("country", "city").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.join(cities.select("country", "city").distinct(), ["country", "city"], "left_anti")


def on_watchlist(archive: DataFrame, cities: DataFrame) -> DataFrame:
    """Archive rows whose city text is on the watch list (polled), whatever the country."""
    watched = cities.where(F.col("polled")).select("city").distinct()
    return archive.join(watched, "city", "left_semi").select(*archive.columns)


def coverage(archive: DataFrame) -> DataFrame:
    """Per country, city and specie: first and last day, days, rows and days missing."""
    day = iso_day("date")
    per_day = (archive.select("country", "city", "specie", day.alias("day"))
               .where(F.col("day").isNotNull())
               .groupBy("country", "city", "specie", "day").agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("country", "city", "specie").agg(
                F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                F.count(F.lit(1)).alias("days"), F.sum("n").alias("rows"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long")))


def coverage_gaps(archive: DataFrame) -> DataFrame:
    """Runs of missing calendar days inside each city's and specie's reported range.

    Reported days are reduced to one row per (country, city, specie, day) before the
    window, so each window partition holds at most one row per calendar day.
    """
    days = (archive.select("country", "city", "specie", iso_day("date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("country", "city", "specie").orderBy("day")
    prev = F.lag("day").over(w)
    return (days.withColumn("prev", prev)
            .where(F.datediff("day", "prev") > 1)
            .select("country", "city", "specie", F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("day", 1).alias("gap_end"),
                    (F.datediff("day", "prev") - 1).cast("int").alias("missing_days")))


def country_daily(archive: DataFrame) -> DataFrame:
    """PM2.5 medians per country and day: rows, distinct cities, mean and max."""
    return pm25_values(archive).groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"),
        F.avg("m").alias("mean_median"), F.max("m").alias("max_median"))


def city_monthly(archive: DataFrame) -> DataFrame:
    """PM2.5 medians per city and month: rows, distinct days, mean, min and max."""
    return _monthly(archive).drop("exact_mean")


def _monthly(archive: DataFrame) -> DataFrame:
    """``city_monthly`` with a mean that does not depend on the order of rows, for ranking:
    from a decimal sum, unless a value does not fit a decimal."""
    exact = F.col("m").try_cast("decimal(28,10)")
    exact_mean = F.when(F.count(exact) == F.count("m"), (F.sum(exact) / F.count("m")).cast("double")).otherwise(F.avg("m"))
    return (pm25_values(archive).withColumn("month", F.substring("date", 1, 7))
            .groupBy("country", "city", "month").agg(
                exact_mean.alias("exact_mean"),
                F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days"),
                F.avg("m").alias("mean_median"), F.min("m").alias("min_median"),
                F.max("m").alias("max_median")))


def worst_cities_monthly(archive: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the cities with the highest mean PM2.5 median, ties at the cut kept."""
    monthly = _monthly(archive)
    w = Window.partitionBy("month").orderBy(F.col("exact_mean").desc())
    return (monthly.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "country", "city", "mean_median", "days"))


def pm25_quantiles(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city, the 10th, 50th and 90th percentile of PM2.5 medians.

    ``percentile_approx`` merges fixed-size sketches, so a city of any size costs a
    bounded buffer; its rank error is at most rows / accuracy.
    """
    q = F.percentile_approx("m", [0.1, 0.5, 0.9], accuracy)
    return (pm25_values(archive).groupBy("country", "city")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("country", "city", "rows", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def daily_reporting_cities(archive: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct (country, city) pairs reporting on each day.

    The default counts exactly: the distinct pairs per day are bounded by the city list,
    so a two-level aggregation shuffles little. ``exact=False`` uses HyperLogLog++.
    """
    if exact:
        pairs = archive.groupBy("date", "country", "city").agg(F.count(F.lit(1)).alias("n"))
        return pairs.groupBy("date").agg(F.count(F.lit(1)).alias("cities"))
    return archive.groupBy("date").agg(
        F.approx_count_distinct(F.struct("country", "city"), rsd).alias("cities"))


def species_pivot(archive: DataFrame) -> DataFrame:
    """One row per (date, country, city) with the mean numeric median of each specie."""
    rows = archive.where(F.col("specie").isin(SPECIES)).withColumn("m", numeric_value("median"))
    wide = rows.groupBy("date", "country", "city").pivot("specie", SPECIES).agg(F.avg("m"))
    return wide.select("date", "country", "city",
                       *[F.col(f"`{s}`").alias(s.replace("-", "_")) for s in SPECIES])


def month_alert_counts(archive: DataFrame, low: float = UNHEALTHY_LOW,
                       high: float = UNHEALTHY_HIGH) -> DataFrame:
    """Per city and month: days with PM2.5 data, unhealthy days and hazardous days."""
    per_day = (pm25_values(archive)
               .groupBy("country", "city", "date").agg(
                   F.max(((F.col("m") > low) & (F.col("m") < high)).cast("int")).alias("u"),
                   F.max((F.col("m") > high).cast("int")).alias("h")))
    return (per_day.withColumn("month", F.substring("date", 1, 7))
            .groupBy("country", "city", "month").agg(
                F.count(F.lit(1)).alias("pm25_days"),
                F.sum("u").cast("long").alias("unhealthy_days"),
                F.sum("h").cast("long").alias("hazardous_days")))


def unhealthy_episodes(archive: DataFrame, low: float = UNHEALTHY_LOW) -> DataFrame:
    """Maximal runs of consecutive days whose PM2.5 median exceeded ``low``, per city.

    Bad days are reduced to one row per (country, city, day) before the window, so
    the window holds at most one row per calendar day for each city.
    """
    bad = (pm25_values(archive).where(F.col("m") > low)
           .select("country", "city", iso_day("date").alias("day"))
           .where(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("country", "city").orderBy("day")
    islands = bad.withColumn("grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    return (islands.groupBy("country", "city", "grp")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
            .select("country", "city", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days")))
