import math

from airlens.functions.numbers import float32_value, numeric_value
from airlens.operators.summaries import in_band, severity_bands

# Median texts at and around the band edges, with the band each reading gives.
EDGES = [
    # median, unhealthy (numeric), unhealthy (integer part), hazardous
    ("-5", False, False, False),
    ("60", False, False, False),
    ("60.5", True, False, False),
    ("60.99", True, False, False),
    ("1e2", True, False, False),
    ("61", True, True, False),
    (" 75 ", True, True, False),
    ("119.9", True, True, False),
    ("120", False, False, False),
    ("120.5", False, False, True),
    ("121", False, False, True),
    ("", False, False, False),
    ("abc", False, False, False),
    ("-", False, False, False),
    ("NaN", False, False, False),
]


def _archive(spark, medians, specie="pm25"):
    rows = [("airq.history", 0, i, "2020-01-01", "TR", "X", specie, "1", "1", "1", m, "1", None)
            for i, m in enumerate(medians)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, date string, "
                                 "country string, city string, specie string, count string, min string, "
                                 "max string, median string, variance string, station string")


def test_bands_numeric_and_truncated(spark):
    df = _archive(spark, [e[0] for e in EDGES])
    numeric = {r["median"] for r in in_band(df).collect()}
    truncated = {r["median"] for r in in_band(df, truncate=True).collect()}
    hazardous = {r["median"] for r in severity_bands(df).where("band = 'hazardous'").collect()}
    assert numeric == {e[0] for e in EDGES if e[1]}
    assert truncated == {e[0] for e in EDGES if e[2]}
    assert hazardous == {e[0] for e in EDGES if e[3]}


def test_specie_is_case_sensitive(spark):
    assert in_band(_archive(spark, ["75"], specie="PM25")).count() == 0


def test_numbers_independent_of_ansi(spark):
    df = spark.createDataFrame([("1e2",), ("abc",), ("",), (None,), (" 7 ",)], "v string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = [r[0] for r in df.select(numeric_value("v")).collect()]
        assert got == [100.0, None, None, None, 7.0]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_float32_words_and_rounding(spark):
    df = spark.createDataFrame([("0.1",), ("NaN",), ("-infinity",), ("inf",), ("1d",), ("",), ("+INFINITY",)], "v string")
    got = [r[0] for r in df.select(float32_value("v").alias("f")).collect()]
    assert abs(got[0] - 0.1) < 1e-8 and got[0] != 0.1
    assert math.isnan(got[1])
    assert got[2] == float("-inf")
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6] == float("inf")
    assert df.select(float32_value("v").alias("f")).schema["f"].dataType.simpleString() == "float"
