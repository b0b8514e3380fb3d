"""Results stay the same when executors come and go between the steps of an operator.

Spark deals the files of a table by the cores it has, so each step here runs with others."""

import datetime as dt
import itertools
import random

import pytest

from airlens import session
from airlens.llm import near_duplicates, repeated_passages, source_mix, tables, url_filter, warc

CORES = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in several files of several row groups."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefg", k=5)) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, rows = text(90), []
    for i in range(600):
        rows.append((i, rows[-1][1] + " x" if i % 4 == 1 else text(rng.randint(30, 80)) + (shared if i % 9 == 0 else ""), "abc"[i % 3], f"http://a{i % 7}.net/{i}"))
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string, url string").repartition(5).sortWithinPartitions(
        "doc_id").write.option("parquet.block.size", 8192).parquet(path)
    return path


OPERATORS = {
    "near duplicates": lambda docs: near_duplicates.near_duplicates(docs, 80).drop(tables.ROW),
    "without near duplicates": lambda docs: near_duplicates.without_near_duplicates(docs, 80),
    "repeated passages": lambda docs: repeated_passages.without_repeats(docs).select("doc_id", "kept_sha256"),
    "source mix": source_mix.mix_sources,
    "web archive": lambda docs: warc.read_archive(warc.write_archive(
        docs.selectExpr("doc_id page_id", "url", "substring(text, 1, 3) html"), dt.datetime(2020, 1, 1))),
    "url filter": lambda docs: url_filter.judged(docs, docs.sparkSession.createDataFrame(
        url_filter.RULES, "verdict string, host string, path string")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_do_not_depend_on_the_number_of_cores(spark, folder, monkeypatch, name):
    def rows():
        found = OPERATORS[name](spark.read.parquet(folder))
        return sorted(map(str, found.collect()))

    cores, write = itertools.cycle(["1", "7", "3"]), session.stored

    def stored(df, label):
        written = write(df, label)
        spark.conf.set(CORES, next(cores))
        return written

    before = rows()
    for module in (tables, near_duplicates, repeated_passages, source_mix, warc, url_filter):
        monkeypatch.setattr(module, "stored", stored)
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert rows() == before
    finally:
        spark.conf.unset(CORES)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_table_read_again_can_number_its_rows_otherwise(spark, folder):
    found = []
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        for cores in ("1", "7"):
            spark.conf.set(CORES, cores)
            found.append({tuple(x) for x in tables.with_row_numbers(spark.read.parquet(folder)).select("doc_id", tables.ROW).collect()})
    finally:
        spark.conf.unset(CORES)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found[0] != found[1]
