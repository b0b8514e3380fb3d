"""Tables that change in one step and keep every earlier state.

A table is a folder of immutable partition folders and a list of them for each snapshot. A load
writes only its own rows, as a new layer over the partitions it touches, and then puts its list
in place with a single rename. In a partition, a row hides those with equal keys in the layers
below. A partition that has many layers is written anew as one by the next load that touches it.

 A reader takes one list, so it sees the table before or after a load, never a
part of it, and a load that stops half-way leaves nothing behind that anyone reads.

Old snapshots stay readable. Their folders are never removed here: that is left to the storage's
own rules for keeping data."""

from __future__ import annotations

import functools
import json
import operator
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Holds a file for each snapshot, named by its number. Readers of the data skip such folders.
LISTS = "_snapshots"
LOAD = "load"
#: Layers of a partition at most.
LAYERS = 8


class Snapshot(NamedTuple):
    number: int
    label: str | None  #: of the load that made it
    loads: dict[str, int]  #: the last number of every named load so far
    columns: StructType
    keys: list[str]  #: columns by which a row replaces older ones
    parts: dict[str, list[str]]  #: partition folder -> the load folders that have its layers, oldest first


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def last_number(spark: SparkSession, path: str) -> int | None:
    """The number of the latest snapshot, or None if there is no table yet."""
    folder, files = _files(spark, f"{path}/{LISTS}")
    names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(x) for x in names if x.isdecimal()), default=None)


def snapshot(spark: SparkSession, path: str, number: int | None = None) -> Snapshot:
    """A snapshot's list, by default the latest."""
    number = last_number(spark, path) if number is None else number
    if number is None:
        raise FileNotFoundError(f"no table at {path}")
    file, files = _files(spark, f"{path}/{LISTS}/{number}")
    stream = files.open(file)
    try:
        found = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    # Lists without keys are older than layers and name one load folder for each partition.
    parts = found["parts"] if "keys" in found else {part: [load] for part, load in found["parts"].items()}
    return Snapshot(number, found["label"], found["loads"], StructType.fromJson(found["columns"]), found.get("keys", []), parts)


def _put(spark: SparkSession, path: str, new: Snapshot) -> None:
    """Makes a snapshot the latest. Fails if another load was faster."""
    text = json.dumps({"label": new.label, "loads": new.loads, "columns": new.columns.jsonValue(), "keys": new.keys, "parts": new.parts})
    hidden, files = _files(spark, f"{path}/{LISTS}/.{uuid.uuid4().hex}")
    out = files.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(kind, 1)
    options[0] = kind.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(hidden), files.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{path}/{LISTS}/{new.number}")), options)


def _read(spark: SparkSession, path: str, columns: StructType, keys: list[str], parts: dict[str, list[str]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], columns)
    # Layers are counted from the top, which nothing hides.
    layers: dict[int, list[str]] = {}
    for part, loads in parts.items():
        for i, load in enumerate(reversed(loads)):
            layers.setdefault(i if len(loads) > 1 else -1, []).append(f"{path}/{LOAD}={load}/{part}")
    rows = {i: spark.read.schema(columns).option("basePath", path).parquet(*x).select(*columns.names, F.lit(i).alias("_layer")) for i, x in layers.items()}
    union = functools.partial(functools.reduce, DataFrame.unionByName)
    shown = [x for i, x in rows.items() if i < 1]
    if len(rows) > len(shown):
        last = max(rows)
        above = union([x.select(F.col("_layer").alias("_above"), *[F.col(k).alias(f"_above_{k}") for k in keys]) for i, x in rows.items() if 0 <= i < last])
        hidden = functools.reduce(operator.and_, [F.col(k) == F.col(f"_above_{k}") for k in keys], F.col("_above") < F.col("_layer"))
        # Merged, so that the keys don't pass through the driver.
        shown.append(union([x for i, x in rows.items() if i > 0]).join(above.hint("merge"), hidden, "left_anti"))
    return union(shown).drop("_layer")


def read(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The table as of a snapshot, by default the latest. Later loads don't change what it gives."""
    found = snapshot(spark, path, number)
    return _read(spark, path, found.columns, found.keys, found.parts)


def upsert(batch: DataFrame, path: str, keys: list[str], partitions: list[str], load: str | None = None, number: int = 0) -> int:
    """Puts ``batch`` into the table in one step, replacing rows with equal ``keys``, and returns
    the snapshot that has it. Creates the table if there is none.

    ``partitions`` are columns of the batch that follow from its keys, which stay the same for all
    loads; only partitions with rows of the batch get a layer. Columns that the table lacks are added, null in older rows. A load
    with a name is done once: with the same or a lower ``number``, it changes nothing again."""
    spark, latest = batch.sparkSession, last_number(batch.sparkSession, path)
    old = Snapshot(-1, None, {}, StructType(), keys, {}) if latest is None else snapshot(spark, path, latest)
    if load is not None and old.loads.get(load, -1) >= number:
        return old.number
    names = set(batch.columns)
    columns = StructType([*batch.schema.fields, *(f for f in old.columns.fields if f.name not in names)])
    touched = {tuple(x) for x in batch.select(*[F.col(c).cast("string") for c in partitions]).distinct().collect()}
    values = lambda part: tuple(unquote(x.split("=", 1)[1]) for x in part.split("/"))
    full = {part: loads for part, loads in old.parts.items() if len(loads) >= LAYERS and values(part) in touched}
    parts = dict(old.parts)
    if touched:
        own = uuid.uuid4().hex
        rows = batch
        if full:
            kept = _read(spark, path, columns, keys, full).join(batch.select(*keys), keys, "left_anti")
            rows = kept.unionByName(batch, allowMissingColumns=True)
        (rows.repartition(*partitions)
         .write.partitionBy(*partitions).parquet(f"{path}/{LOAD}={own}"))
        pattern, files = _files(spark, f"{path}/{LOAD}={own}" + "/*=*" * len(partitions))
        written = ["/".join(x.getPath().toString().rsplit("/", len(partitions))[1:]) for x in files.globStatus(pattern)]
        parts |= {part: [own] if part in full else [*old.parts.get(part, []), own] for part in written}
    _put(spark, path, Snapshot(old.number + 1, load, old.loads | ({load: number} if load is not None else {}), columns, keys, parts))
    return old.number + 1
