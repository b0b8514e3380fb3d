"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from airlens.plans import archive_jobs, message_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_history_filters_reach_the_scan(spark, data_dir):
    plan = _plan(archive_jobs.city_pm25_history(spark, data_dir))
    assert "EqualTo(specie,pm25)" in plan and "EqualTo(city,Velmora)" in plan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1).split(",")
    assert sorted(re.sub(r"#\d+L?", "", c) for c in read) == sorted(
        ["topic", "partition", "offset", "date", "country", "city", "specie", "median"])


def test_each_value_is_decoded_once(spark, data_dir):
    for job in (message_jobs.message_decode, message_jobs.live_message_decode, message_jobs.message_rejects):
        assert _plan(job(spark, data_dir)).count("ArrowEvalPython") == 1


def test_late_messages_window_runs_per_block(spark, data_dir):
    plan = _plan(message_jobs.late_messages(spark, data_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("block" in line for line in windows)
