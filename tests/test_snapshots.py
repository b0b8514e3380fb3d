"""Snapshot tables: loads change them in one step, and earlier states stay as they were."""

import pytest

from airlens.plans import stream_jobs
from airlens.sinks import snapshots

KIND = "day string, part int, id int, value string"


def rows(df):
    return sorted(tuple(x) for x in df.select("id", "value").collect())


def test_upserts_and_earlier_snapshots(spark, tmp_path):
    path = str(tmp_path / "table")
    put = lambda data, *load, kind=KIND: snapshots.upsert(spark.createDataFrame(data, kind), path, ["id"], ["day", "part"], *load)
    assert put([("a/b =", 1, 1, "x"), (None, 2, 2, "y")], "first") == 0
    first = snapshots.read(spark, path)
    assert put([("a/b =", 1, 1, "new"), ("a/b =", 1, 3, "z")], "second") == 1
    assert put([("a/b =", 1, 1, "again")], "second") == 1
    assert put([("a/b =", 1, 1, "later")], "second", 1) == 2
    assert put([], "empty") == 3
    assert put([("c", 1, 4, "w", 7)], kind=KIND + ", more int") == 4
    # The plan of the first snapshot was made before all later loads.
    assert rows(first) == rows(snapshots.read(spark, path, 0)) == [(1, "x"), (2, "y")]
    assert rows(snapshots.read(spark, path, 1)) == [(1, "new"), (2, "y"), (3, "z")]
    latest = snapshots.read(spark, path)
    assert rows(latest) == [(1, "later"), (2, "y"), (3, "z"), (4, "w")]
    assert {x.id: x.more for x in latest.collect()} == {1: None, 2: None, 3: None, 4: 7}
    assert {x.id: x.day for x in latest.collect()}[1] == "a/b ="


def test_a_load_writes_only_its_own_rows(spark, tmp_path):
    """Until a partition has as many layers as it may; every snapshot gives its rows all the same."""
    path, expected = str(tmp_path / "table"), {i: "old" for i in range(100)}
    put = lambda data: snapshots.upsert(spark.createDataFrame([("a", 1, i, x) for i, x in data.items()], KIND), path, ["id"], ["day", "part"])
    states = [expected]
    put(expected)
    for n in range(1, snapshots.LAYERS + 2):
        load = {n: f"new {n}", n + 1: f"new {n}", 100 + n: "added"}
        number = put(load)
        loads = snapshots.snapshot(spark, path, number).parts["day=a/part=1"]
        states.append(states[-1] | load)
        written = spark.read.parquet(f"{path}/{snapshots.LOAD}={loads[-1]}").count()
        assert written == (len(states[-1]) if n == snapshots.LAYERS else len(load)) and len(loads) <= snapshots.LAYERS
    for number, state in enumerate(states):
        assert rows(snapshots.read(spark, path, number)) == sorted(state.items())


def test_readers_see_nothing_of_a_load_that_stops(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    put = lambda data: snapshots.upsert(spark.createDataFrame(data, KIND), path, ["id"], ["day", "part"], "load", len(data))
    put([("a", 1, 1, "x")])
    seen, put_list = [], snapshots._put

    def stop(*_):
        seen.append(rows(snapshots.read(spark, path)))
        raise RuntimeError("stopped")

    monkeypatch.setattr(snapshots, "_put", stop)
    batch = [("a", 1, 1, "new"), ("b", 1, 2, "y")]
    with pytest.raises(RuntimeError):
        put(batch)
    assert seen == [[(1, "x")]] == [rows(snapshots.read(spark, path))]
    monkeypatch.setattr(snapshots, "_put", put_list)
    put(batch)
    assert rows(snapshots.read(spark, path)) == [(1, "new"), (2, "y")]


def test_of_two_loads_at_once_one_fails(spark, tmp_path):
    path = str(tmp_path / "table")
    snapshots.upsert(spark.createDataFrame([("a", 1, 1, "x")], KIND), path, ["id"], ["day", "part"])
    with pytest.raises(Exception, match="AlreadyExists"):
        snapshots._put(spark, path, snapshots.snapshot(spark, path)._replace(parts={}))
    assert rows(snapshots.read(spark, path)) == [(1, "x")]


def test_monthly_snapshots_of_the_archive(spark, data_dir, tmp_path):
    path = str(tmp_path / "archive")
    found = stream_jobs.archive_snapshots(spark, data_dir, path).orderBy("snapshot").collect()
    assert [x.month for x in found][0] is None and [x.month for x in found][1:] == sorted(x.month for x in found[1:]) and len(found) > 2
    total = 0
    for x in found:
        total += x.added
        assert x["rows"] == total and x.unhealthy > 0
    loaded = stream_jobs.archive_upsert_load(spark, data_dir)
    last = snapshots.read(spark, path).select(*loaded.columns)
    assert last.exceptAll(loaded).count() == loaded.exceptAll(last).count() == 0
    assert stream_jobs.archive_snapshots(spark, data_dir, path).count() == len(found)
