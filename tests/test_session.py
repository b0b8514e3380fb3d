"""What storing a table leaves behind."""

import time

import pytest

from airlens.session import stored

FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


@pytest.mark.parametrize("setting", [None, "false"])
def test_a_stored_table_leaves_no_shuffle_files(spark, setting):
    if setting:
        spark.conf.set(FREE, setting)
    try:
        before = shuffle_files(spark)
        assert stored(spark.range(5000).repartition(3).groupBy("id").count(), "counts").where("count = 1").select("id").collect()
        assert spark.conf.get(FREE, None) == setting
    finally:
        spark.conf.unset(FREE)
    # Spark deletes them in the background.
    until = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
