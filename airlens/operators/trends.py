"""Comparisons of PM2.5 over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.operators.model import daily_pm25


def year_on_year(archive: DataFrame) -> DataFrame:
    """Per city and month, the mean PM2.5 of its days and of the same calendar days a year
    earlier. Only days that have a value in both years count, each once; 29 February never does.

    A city has one row per calendar day when its days are compared, whatever its readings."""
    day = F.unix_date("day")
    back = lambda days: F.first("y").over(Window.partitionBy("country", "city").orderBy(day).rangeBetween(-days, -days))
    # A year is 366 days long if it holds a 29 February.
    year = F.datediff("day", F.add_months("day", -12))
    days = (daily_pm25(archive).withColumn("previous", F.when(year == 366, back(366)).otherwise(back(365)))
            .where(F.col("previous").isNotNull() & (F.date_format("day", "MM-dd") != "02-29")))
    return days.groupBy("country", "city", F.col("day").cast("string").substr(1, 7).alias("month")).agg(
        F.count("*").alias("days"), F.avg("y").alias("mean_pm25"), F.avg("previous").alias("previous_pm25"))
