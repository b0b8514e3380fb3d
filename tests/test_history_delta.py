"""What files add to the archive, against plain sets of records."""

import datetime as dt
from collections import Counter

from airlens.operators import history_csv
from airlens.plans import csv_jobs
from airlens.sources.tables import ARCHIVE, HISTORY_CSV, read_table

FIELDS = history_csv.FIELDS


def test_delta_equals_plain_sets(spark, data_dir, tmp_path):
    record = lambda x: tuple(x[f] for f in FIELDS)
    lines = history_csv.normalize(read_table(spark, data_dir, HISTORY_CSV)).collect()
    archive = read_table(spark, data_dir, ARCHIVE)
    held = {record(x) for x in archive.collect()}
    days, times, first = {x[:4] for x in held}, Counter(map(record, lines)), {}
    for x in sorted(lines, key=lambda x: (x.file_name.encode(), x.line_no)):
        first.setdefault(record(x), (x.file_name, x.line_no))
    expected = {(*r, "correction" if r[:4] in days else "new", *first[r], n) for r, n in times.items() if r not in held}
    found = csv_jobs.history_delta_load(spark, data_dir, str(tmp_path / "delta"), str(tmp_path / "rejects"))
    assert {tuple(x) for x in found.collect()} == expected and found.count() == len(expected)
    assert {x[9] for x in expected} == {"new", "correction"}
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == csv_jobs.history_csv_rejects(spark, data_dir).count()
    # Once the archive has them, the same files add nothing.
    loaded = archive.select(*FIELDS).unionByName(found.select(*FIELDS))
    assert history_csv.delta(history_csv.normalize(read_table(spark, data_dir, HISTORY_CSV)), loaded).count() == 0


def test_texts_compare_exactly(spark):
    kind = "file_name string, line_no int, " + ", ".join(f"{f} string" for f in FIELDS)
    day = ("2020-01-01", "NA", "Lima", "pm25")
    rows = [("b", 2, *day, *"12345"), ("a", 9, *day, *"12345"), ("a", 10, *day, *"1234", "5.0"), ("a", 3, *day[:2], "lima", *"x12345")]
    archive = spark.createDataFrame([(*day, *"1234", "5.0")], ", ".join(f"{f} string" for f in FIELDS))
    found = history_csv.delta(spark.createDataFrame(rows, kind), archive).collect()
    assert {(x.city, x.action, x.file_name, x.line_no, x.lines) for x in found} == {("Lima", "correction", "a", 9, 2), ("lima", "new", "a", 3, 1)}
    assert dt.date.fromisoformat(found[0].date)
