"""Helpers that the corpus operators share."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import stored

#: The column that numbers the rows of a table; texts are joined on it.
ROW = "__row"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_row_numbers(df: DataFrame) -> DataFrame:
    """The rows with a number each, good for one pass. Spark deals files anew at every read,
    by the cores it then has, so a second pass can number the rows otherwise."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def numbered(df: DataFrame) -> DataFrame:
    """The rows with a number each, stored with it, so that every later read gives the same
    numbers. Null or repeated ids then do no harm. Rows that have numbers keep them."""
    return df if ROW in df.columns else stored(with_row_numbers(df), "numbered")


def union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)
