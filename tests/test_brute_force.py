"""Queries without reference SQL, checked against brute-force pandas or exact round trips
on the smallest landed tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.functions.avro import decode_frame
from airlens.operators import live, messages, summaries
from airlens.plans import archive_jobs, message_jobs
from airlens.sources import registry
from airlens.sources.tables import ARCHIVE, MESSAGES, SCHEMAS, read_table


def test_summary_encoding_round_trips(spark, data_dir):
    schemas = read_table(spark, data_dir, SCHEMAS)
    layouts = registry.layouts(schemas, "airq.history-value")
    archive = {tuple(r[:3]): r for r in read_table(spark, data_dir, ARCHIVE).collect()}
    encoded = archive_jobs.summary_avro_encode(spark, data_dir).collect()
    assert len(encoded) == len(archive)
    for r in encoded:
        sid, reason, fields = decode_frame(bytes(r["value"]), layouts)
        row = archive[(r["topic"], r["partition"], r["offset"])]
        assert (sid, reason) == (7, None)
        assert all(fields[f] == row[f] for f in messages.HISTORY_FIELDS)


def test_quantiles_within_rank_error(spark, data_dir):
    values = summaries.pm25_values(read_table(spark, data_dir, ARCHIVE)).select("country", "city", "m").toPandas()
    got = archive_jobs.city_pm25_quantiles(spark, data_dir).toPandas()
    assert len(got) == values.groupby(["country", "city"]).ngroups
    for _, row in got.iterrows():
        v = np.sort(values[(values.country == row.country) & (values.city == row.city)].m.to_numpy())
        n = len(v)
        assert row.rows == n
        e = max(1.0, 0.01 * n)
        for q, x in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert x in v
            assert (v < x).sum() <= q * n + e and (v <= x).sum() >= q * n - e


def _readings(spark, data_dir):
    rows = messages.live_readings(read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS))
    pdf = live.with_pm25(rows).select("city", "reading_time", "p").toPandas()
    pdf["date"] = pdf.reading_time.dt.date
    return pdf


def test_live_daily_summary(spark, data_dir):
    pdf = _readings(spark, data_dir)
    got = {(r["date"], r["city"]): r for r in message_jobs.live_to_daily_summary(spark, data_dir).collect()}
    groups = pdf.groupby(["date", "city"]).p
    assert len(got) == groups.ngroups
    for (date, city), p in groups:
        r = got[(date, city)]
        assert r["count"] == len(p) and r["min"] == p.min() and r["max"] == p.max()
        assert math.isclose(r["median"], float(np.median(p)), rel_tol=1e-9)
        assert math.isclose(r["variance"], float(np.var(p)), rel_tol=1e-9, abs_tol=1e-12)


def test_live_latest_per_city(spark, data_dir):
    rows = messages.live_readings(read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, SCHEMAS))
    pdf = rows.where(F.col("reading_time").isNotNull()).toPandas()
    pdf["neg_partition"] = -pdf.partition
    best = (pdf.sort_values(["reading_time", "message_time", "neg_partition", "offset"])
            .groupby("city").tail(1).set_index("city"))
    got = {r["city"]: r for r in message_jobs.live_latest_per_city(spark, data_dir).collect()}
    assert set(got) == set(best.index)
    for city, r in got.items():
        assert (r["partition"], r["offset"]) == (best.loc[city, "partition"], best.loc[city, "offset"])


def test_gaps_add_up_to_coverage(spark, data_dir):
    gaps = archive_jobs.coverage_gaps(spark, data_dir).groupBy("country", "city", "specie").agg(
        F.sum("missing_days").alias("gap_days"))
    coverage = archive_jobs.city_specie_coverage(spark, data_dir)
    joined = coverage.join(gaps, ["country", "city", "specie"], "left").fillna(0, ["gap_days"])
    assert joined.where(F.col("gap_days") != F.col("missing_days")).count() == 0


@pytest.mark.parametrize("job", [message_jobs.live_to_daily_summary, message_jobs.live_latest_per_city,
                                 message_jobs.late_messages, archive_jobs.city_specie_coverage],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, job):
    def snapshot():
        df = job(spark, data_dir)
        cols = [F.unix_micros(f.name).alias(f.name) if f.dataType.simpleString() == "timestamp"
                else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert snapshot() == shifted
