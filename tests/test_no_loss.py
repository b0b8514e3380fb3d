"""Stored rows survive a job that stops, and a second query on the same table."""

import os

import pytest

from airlens.sources.tables import SCHEMAS, read_table, stream_table
from airlens.streaming import jobs


def test_rows_survive_a_stop_within_an_overwrite(spark, tmp_path, monkeypatch):
    path, kind = str(tmp_path / "table"), "day int, id int, value string"
    jobs.upsert_rows(spark, spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], kind), path, ["id"], ["day"])
    batch, overwrite = spark.createDataFrame([(1, 2, "c")], kind), jobs._overwrite

    def stop(*_):
        os.rename(f"{path}/day=1", tmp_path / "gone")
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "_overwrite", stop)
    with pytest.raises(RuntimeError):
        jobs.upsert_rows(spark, batch, path, ["id"], ["day"])
    monkeypatch.setattr(jobs, "_overwrite", overwrite)
    jobs.upsert_rows(spark, batch, path, ["id"], ["day"])
    assert sorted((x.id, x.value) for x in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]


def test_second_query_adds_to_the_alert_table(spark, data_dir, tmp_path):
    table, counts = str(tmp_path / "alerts"), []
    for checkpoint in ("first", "second"):
        jobs.deliver_alerts(stream_table(spark, data_dir, "aq_messages"), read_table(spark, data_dir, SCHEMAS), table,
                            str(tmp_path / checkpoint), available_now=True).awaitTermination()
        counts.append(jobs.read_batches(spark, table).count())
    assert counts[0] > 0 and counts[1] == 2 * counts[0]


def test_filter_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in read_table(spark, data_dir, "aq_archive").where("specie = 'pm25'")._jdf.queryExecution().toString()
