"""Cities with the same values in another order share a rank. The values are made up."""

from airlens.operators import summaries


def test_equal_values_share_a_rank(spark):
    values = ["0.1", "0.2", "0.3", "0.7", "57.2"]
    rows = [(f"2020-01-{d + 1:02}", "AA", city, "pm25", v) for city, own in (("A", values), ("B", values[::-1])) for d, v in enumerate(own)]
    archive = spark.createDataFrame(rows, "date string, country string, city string, specie string, median string").coalesce(1)
    assert [x["rank"] for x in summaries.worst_cities_monthly(archive).collect()] == [1, 1]
