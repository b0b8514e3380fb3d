from airlens.operators import reports

COLUMNS = ("topic string, partition int, offset bigint, date string, country string, city string, "
           "specie string, median string")


def _archive(spark):
    rows = [("t", 0, 1, "2020-01-01", "TR", "İzmir", "pm25", "70"),
            ("t", 0, 2, "2020-01-02", "TR", "Izmir", "pm25", "80"),
            ("t", 0, 3, "2020-01-02", "TR", "İzmir", "o3", "9"),
            ("t", 0, 4, "2020-01-03", "JP", "Velmora", "pm25", "99"),
            ("t", 0, 5, "2020-01-03", "CL", "Velmora", "pm25", "12")]
    return spark.createDataFrame(rows, COLUMNS)


def _predictions(spark):
    rows = [("t", 1, 9, "2020-01-03", "CL", "Velmora", "pm25", 1.0),
            ("t", 0, 8, "2020-01-03", "JP", "Velmora", "pm25", 2.0),
            ("t", 0, 1, "2020-01-01", "JP", "Velmora", "pm25", 3.0),
            ("t", 0, 7, "2020-01-01", "PE", "Lima", "pm25", 4.0)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, date string, country string, "
                                 "city string, specie string, prediction double")


def test_history_matches_exact_text_only(spark):
    archive = _archive(spark)
    assert [r["offset"] for r in reports.city_history(archive, "İzmir").collect()] == [1]
    assert reports.city_history(archive, "x' OR '1'='1").count() == 0
    assert reports.city_history(archive, "Velmora").count() == 2


def test_latest_prediction_ties(spark):
    got = reports.latest_prediction(_predictions(spark), "Velmora").collect()
    assert len(got) == 1 and got[0]["prediction"] == 2.0
    assert reports.latest_prediction(_predictions(spark), "Nowhere").count() == 0


def test_city_report_keeps_both_sides(spark):
    rows = reports.city_report(_archive(spark), _predictions(spark)).collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r["city"], []).append(r)
    assert len(by_city["Velmora"]) == 2 and {r["prediction"] for r in by_city["Velmora"]} == {2.0}
    assert by_city["İzmir"][0]["prediction"] is None
    assert len(by_city["Lima"]) == 1 and by_city["Lima"][0]["offset"] is None and by_city["Lima"][0]["prediction"] == 4.0
