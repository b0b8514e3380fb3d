"""Reading the landed tables and folders the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables of the air-quality data set, by name, as landed in a data folder.
ARCHIVE = "aq_archive"
MESSAGES = "aq_messages"
SCHEMAS = "aq_schemas"
CITIES = "aq_cities"
FEED_RESPONSES = "aq_feed_responses"
HISTORY_CSV = "aq_history_csv"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing at ``path``.

    ``path`` is a folder that receives files, or a single file; a single file is
    streamed by watching its folder for that one name, so that a later file landed
    under the same name pattern is picked up too.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one table of a data folder, with the schema its files declare."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return read_stream(spark, path, schema)


def read_with_format(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Generic batch scan (``jdbc``, ``kafka``, ``parquet`` ...) with caller-supplied options.

    For JDBC give ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so that the scan runs as parallel range queries.
    """
    return spark.read.format(fmt).options(**options).load()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int,
              upper: int, partitions: int, **properties: str) -> DataFrame:
    """Read a database table as ``partitions`` parallel range queries on a numeric column.

    Without the partition options a JDBC read is a single query in a single task; the
    bounds only decide the split points, every row is still read. Credentials and the
    driver class come from the caller's ``properties``.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
