"""Live readings: current conditions, daily summaries and hourly windows per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.numbers import numeric_value
from airlens.operators.model import least_squares, moments
from airlens.operators.summaries import iso_day, pm25_values
from airlens.session import stored

#: What a live reading measures: PM2.5, humidity, temperature and wind.
WEATHER = ["pm25", "h", "t", "w"]


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def with_pm25(readings: DataFrame) -> DataFrame:
    """Readings that have a reading time and a numeric PM2.5 value ``p``."""
    return (readings.where(F.col("reading_time").isNotNull())
            .withColumn("p", numeric_value("pm25")).where(F.col("p").isNotNull()))


def latest_per_city(readings: DataFrame) -> DataFrame:
    """The most recent reading per city (then latest message, lowest partition, highest offset)."""
    order = F.struct("reading_time", "message_time", (-F.col("partition")).alias("np"), "offset")
    row = F.struct("reading_time", "pm25", "h", "t", "w", "partition", "offset")
    return (readings.where(F.col("reading_time").isNotNull())
            .groupBy("city").agg(F.max_by(row, order).alias("r")).select("city", "r.*"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per city and UTC day: count, min, max, median and population variance of PM2.5."""
    return (with_pm25(readings).withColumn("date", utc_day(F.col("reading_time")))
            .groupBy("date", "city").agg(
                F.count(F.lit(1)).alias("count"), F.min("p").alias("min"), F.max("p").alias("max"),
                F.median("p").alias("median"), F.var_pop("p").alias("variance"))
            .select("date", "city", F.lit("pm25").alias("specie"), "count", "min", "max",
                    "median", "variance"))


def reconcile(live_daily: DataFrame, archive: DataFrame) -> DataFrame:
    """Live daily medians beside the archived mean PM2.5 median of the same city and day."""
    history = (pm25_values(archive).withColumn("day", iso_day("date"))
               .where(F.col("day").isNotNull())
               .groupBy(F.col("day").alias("date"), "city")
               .agg(F.avg("m").alias("history_median"), F.count(F.lit(1)).alias("history_rows")))
    live = live_daily.select("date", "city", F.col("median").alias("live_median"))
    return (live.join(history, ["date", "city"])
            .select("date", "city", "live_median", "history_median", "history_rows",
                    (F.col("live_median") - F.col("history_median")).alias("diff")))


def forecast_next_hour(readings: DataFrame) -> DataFrame:
    """Each city's PM2.5 forecast for the hour after its latest reading.

    One least-squares model of all cities tells the PM2.5 one hour later from the PM2.5, the
    humidity, the temperature and the wind now. Of several readings of a city and time, the one
    sent last counts. Without a unique best fit there are no rows. A city's readings are put in
    order by their minute and second, so those an hour apart are neighbours."""
    values = {c: numeric_value(c) for c in WEATHER}
    usable = readings.where(F.col("reading_time").isNotNull()).select(
        "city", "reading_time", F.struct("message_time", -F.col("partition"), "offset").alias("sent"), *[v.alias(c) for c, v in values.items()])
    kept = (usable.dropna(subset=WEATHER).groupBy("city", "reading_time").agg(F.max_by(F.struct(*WEATHER), "sent").alias("v"))
            .select("city", "reading_time", "v.*"))
    seconds = F.unix_seconds("reading_time")
    same_phase = Window.partitionBy("city", F.pmod(seconds, F.lit(3600))).orderBy("reading_time")
    kept = stored(kept.withColumn("later", F.when(F.lead(seconds).over(same_phase) == seconds + 3600, F.lead("pm25").over(same_phase))), "readings")
    weights = least_squares(kept.where(F.col("later").isNotNull()).agg(*moments([*WEATHER, "later"])).first().asDict(), len(WEATHER))
    latest = kept.groupBy("city").agg(F.max_by(F.struct("reading_time", *WEATHER), "reading_time").alias("v")).select("city", "v.*")
    *slopes, intercept = weights or [0.0] * (len(WEATHER) + 1)
    forecast = sum((F.col(c) * w for c, w in zip(WEATHER, slopes, strict=True)), F.lit(intercept))
    return latest.where(F.lit(weights is not None)).select(
        "city", "reading_time", "pm25", (F.col("reading_time") + F.expr("INTERVAL 1 HOUR")).alias("forecast_time"), forecast.alias("forecast_pm25"))


def hourly_windows(readings: DataFrame) -> DataFrame:
    """PM2.5 readings per city and UTC hour: count, mean and max."""
    return (with_pm25(readings)
            .groupBy("city", F.window("reading_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("p").alias("mean_pm25"),
                 F.max("p").alias("max_pm25"))
            .select("city", F.col("w.start").alias("window_start"), "readings", "mean_pm25", "max_pm25"))


def pm25_readings(readings: DataFrame) -> DataFrame:
    """The position, city, time and numeric PM2.5 of each reading."""
    return readings.select("topic", "partition", "offset", "city", "reading_time", numeric_value("pm25").alias("pm25_value"))


def is_in_band(low: float = 60.0, high: float = 120.0) -> Column:
    """Whether a reading's numeric PM2.5 lies strictly between low and high."""
    return (F.col("pm25_value") > low) & (F.col("pm25_value") < high)
