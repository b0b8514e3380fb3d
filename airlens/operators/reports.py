"""City reports: PM2.5 history and the latest prediction, by exact city name.

City names are matched as exact text (no case, accent, composition or white-space
folding) and always as a column value, never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.summaries import POSITION


def city_history(archive: DataFrame, city: str) -> DataFrame:
    """One city's archived PM2.5 rows: position, date, country, city, specie, median."""
    return (archive.where((F.col("specie") == "pm25") & (F.col("city") == F.lit(city)))
            .select(*POSITION, "date", "country", "city", "specie", "median"))


def _latest_key():
    # Latest date first, then the lowest partition, then the lowest offset.
    return F.struct("date", (-F.col("partition")).alias("np"), (-F.col("offset")).alias("no"))


def latest_prediction(predictions: DataFrame, city: str) -> DataFrame:
    """Zero or one row: the prediction of the city's latest scored day."""
    rows = predictions.where(F.col("city") == F.lit(city))
    best = rows.agg(F.max_by(F.struct("country", "city", "specie", "prediction"), _latest_key()).alias("r"))
    return best.where(F.col("r").isNotNull()).select("r.*")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One row per city name: its latest scored day's prediction."""
    return (predictions.groupBy("city")
            .agg(F.max_by(F.struct("country", "specie", "prediction"), _latest_key()).alias("r"))
            .select("city", "r.prediction"))


def city_report(archive: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every city's PM2.5 history beside its latest prediction.

    History rows keep their prediction (null when the city has none); a city with a
    prediction but no history gets one row of its own. The per-city prediction table
    has one row per city, so the left join never multiplies history rows, and the
    extra cities come from a small anti join instead of a full outer join on a key
    that one busy city may dominate.
    """
    history = archive.where(F.col("specie") == "pm25").select(
        "city", *POSITION, "date", "country", "specie", "median")
    latest = latest_predictions(predictions)
    with_pred = history.join(latest, "city", "left")
    history_cities = history.select("city").distinct()
    orphans = latest.join(history_cities, "city", "left_anti").select(
        "city", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("date", "string"),
            ("country", "string"), ("specie", "string"), ("median", "string")]],
        "prediction")
    return with_pred.unionByName(orphans)
