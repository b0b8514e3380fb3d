"""History CSV files: parse landed lines, bind columns by header name, publish.

Landed files arrive as one row per line: ``file_name, line_no, line``. Line 1 of
each file is its header. Columns are bound by header *name*, so files that reorder
columns or add a ``Station`` column read the same; every cell stays text (``NA`` is
a country, not a missing value). A line becomes a daily summary only when it has as
many cells as its header, the header names all nine fields and none of the nine
cells is empty; any other non-empty line is a reject with its reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.avro import encode_record, frame
from airlens.session import stored
from airlens.sources import registry

# Header names of the nine daily-summary fields, and the field each one fills.
HEADER_NAMES = {
    "Date": "date", "Country": "country", "City": "city", "Specie": "specie",
    "count": "count", "min": "min", "max": "max", "median": "median", "variance": "variance",
}
FIELDS = list(HEADER_NAMES.values())
#: What a record reports on; several records of one are corrections of each other.
DAY = FIELDS[:4]

# A comma and the cell after it: quoted as a whole, or whatever comes before the next comma.
_CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _cells(line):
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.transform(cells, lambda c: F.when(
        c.rlike(r'(?s)\A".*"\z') & (F.length(c) > 1), F.regexp_replace(c.substr(F.lit(2), F.length(c) - 2), '""', '"')
    ).otherwise(c))


def parse(lines: DataFrame) -> DataFrame:
    """Each non-empty data line with its cells, bound fields and reject ``reason`` (null if accepted)."""
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    df = lines.select("file_name", "line_no", "line", text.alias("text"))
    df = df.withColumn("cells", _cells(F.col("text")))
    header = df.where(F.col("line_no") == 1).select(
        "file_name",
        F.size("cells").alias("header_cells"),
        *[F.array_position("cells", name).cast("int").alias(f"_i_{field}")
          for name, field in HEADER_NAMES.items()],
    )
    data = df.where((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(header, "file_name", "left")
    header_ok = F.lit(True)
    for field in FIELDS:
        header_ok = header_ok & F.coalesce(F.col(f"_i_{field}") > 0, F.lit(False))
    values = {f: F.when(header_ok, F.try_element_at("cells", F.greatest(F.col(f"_i_{f}"), F.lit(1)))) for f in FIELDS}
    any_empty = F.lit(False)
    for v in values.values():
        any_empty = any_empty | F.coalesce(v == "", F.lit(True))
    reason = (F.when(~header_ok, "header")
              .when(F.size("cells") != F.col("header_cells"), "cell_count")
              .when(any_empty, "empty_cell"))
    return joined.select("file_name", "line_no", "line", reason.alias("reason"),
                         *[v.alias(f) for f, v in values.items()])


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are nine-field daily summaries, keyed by file and line."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *FIELDS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are not accepted, with the raw line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def normalize(lines: DataFrame) -> DataFrame:
    """Accepted lines as nine-field daily summaries, keyed by file and line."""
    return accepted(parse(lines))


def rejects(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that are not accepted, with the raw line and the reason."""
    return rejected(parse(lines))


def parsed_once(lines: DataFrame) -> DataFrame:
    """``parse`` stored for several readers; accepted lines leave out their raw text."""
    return stored(parse(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "csv-lines")


def delta(summaries: DataFrame, archive: DataFrame) -> DataFrame:
    """What accepted ``summaries`` add to the archive: one row per record that it doesn't hold.

    ``action`` is ``correction`` if the archive has other records of the same day, country, city
    and specie, else ``new``. ``lines`` counts the lines that hold the record; ``file_name`` and
    ``line_no`` name the first. Records compare by their exact text.

    Only the archive rows of days that the files report are looked at further. As long as these
    days are few, they are sent to the archive, and the archive isn't shuffled."""
    records = stored(summaries.groupBy(*FIELDS).agg(
        F.count("*").alias("lines"), F.min(F.struct("file_name", "line_no")).alias("first")), "records")
    held = stored(archive.select(*FIELDS).join(records.select(*DAY).distinct(), DAY, "left_semi").distinct(), "held")
    known = held.select(*DAY).distinct().withColumn("known", F.lit(True))
    return (records.join(held, FIELDS, "left_anti").join(known, DAY, "left")
            .select(*FIELDS, F.when(F.col("known"), "correction").otherwise("new").alias("action"), "first.file_name", "first.line_no", "lines"))


def to_messages(summaries: DataFrame, schemas: DataFrame, topic: str = "airq.history",
                version: int = 1) -> DataFrame:
    """Frame each daily summary as a keyed Avro message of the topic's schema version.

    The key is a random version-4 UUID; the value is magic byte, schema id and body.
    """
    sid, layout = registry.layout_of(schemas, registry.subject_of(topic), version)
    return summaries.select(
        "*",
        F.lit(topic).alias("topic"),
        F.expr("uuid()").cast("binary").alias("key"),
        frame(sid, encode_record(layout)).alias("value"),
    )


def with_file_names(text: DataFrame, base: str | None = None) -> DataFrame:
    """``(file_name, block, line)`` rows of a text scan.

    ``block`` is the path and byte offset of the file split that read the line; ``file_name``
    is the file's path relative to ``base`` (its full path when ``base`` is None). Files that
    ``sinks.tables.write_files`` wrote keep the name in a column of their own.
    """
    block = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start")).alias("block")
    if "file_name" in text.columns:
        return text.select("file_name", block, F.col("value").alias("line"))
    files = text.select(F.col("_metadata.file_path").alias("path"), block, F.col("value").alias("line"))
    name = F.col("path")
    if base:
        marker = os.path.abspath(base).rstrip("/") + "/"
        name = F.when(F.instr(name, marker) > 0,
                      F.expr(f"substring(path, instr(path, '{marker}') + {len(marker)})")).otherwise(name)
    return files.select(name.alias("file_name"), "block", "line")


def file_lines(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Read the CSV files of a folder as numbered ``(file_name, line_no, line)`` rows.

    Files are split like any text file (line breaks are ``\n`` only, so a ``\r``
    stays in the text) and numbered in parallel by ``number_lines``.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    return number_lines(with_file_names(text, base))


def number_lines(lines: DataFrame) -> DataFrame:
    """Give every ``(file_name, block, line)`` row its 1-based line number in its file.

    Each split of a file is read in order by one task, so a line's number is its
    position within its split plus the line counts of the file's earlier splits: a
    prefix sum over the (few) splits of each file. No file is ever gathered into one
    task or one row, however large it is.

    The lines are stored with their positions first: Spark cuts files by the cores it has at
    that moment, so a second read after a lost executor could cut them otherwise.
    """
    rows = stored(lines.withColumn("_rid", F.monotonically_increasing_id()), "csv-lines")
    splits = rows.groupBy("file_name", "block").agg(F.min("_rid").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(offsets, "block").select(
        "file_name", (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")
