from pyspark.sql import functions as F

from airlens.operators import history_csv
from airlens.functions.avro import decode_frame, layout_from_schema

HEADER = "Date,Country,City,Specie,count,min,max,median,variance"
SCHEMA_V1 = ('{"type":"record","name":"daily_summary","fields":[' + ",".join(
    f'{{"name":"{n}","type":"string"}}' for n in history_csv.FIELDS) + "]}")


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_bind_by_header_name(spark):
    files = {
        "a.csv": ["\ufeff" + HEADER + "\r", "2020-01-01,NA,Quito,pm25,5,1,9,4,2\r", "", "2020-01-02,TR,\"Izmir, Upper\",pm25,5,1,9,4,2"],
        "b.csv": ["Station,City,Country,Date,Specie,median,min,max,count,variance",
                  "st-1,Lima,PE,2020-01-03,o3, 7 ,1,9,3,0.5"],
    }
    rows = {(r["file_name"], r["line_no"]): r.asDict() for r in history_csv.normalize(_lines(spark, files)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    assert rows[("a.csv", 2)]["country"] == "NA" and rows[("a.csv", 2)]["variance"] == "2"
    assert rows[("a.csv", 4)]["city"] == "Izmir, Upper"
    b = rows[("b.csv", 2)]
    assert (b["date"], b["city"], b["median"], b["count"]) == ("2020-01-03", "Lima", " 7 ", "3")


def test_rejects_with_reasons(spark):
    files = {
        "a.csv": [HEADER, "2020-01-01,TR,X,pm25,5,1,9,,2", "2020-01-01,TR,X,pm25,5,1,9", "2020-01-01,TR,X,pm25,5,1,9,4,2,extra",
                  "\"a \"\"q\"\"\",TR,X,pm25,5,1,9,4,2"],
        "c.csv": ["Date,Country,City", "2020-01-01,TR,X"],
    }
    lines = _lines(spark, files)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in history_csv.rejects(lines).collect()}
    assert reasons == {("a.csv", 2): "empty_cell", ("a.csv", 3): "cell_count", ("a.csv", 4): "cell_count",
                       ("c.csv", 2): "header"}
    accepted = history_csv.normalize(lines).collect()
    assert [r["date"] for r in accepted] == ['a "q"']


def test_published_messages_decode_back(spark):
    lines = _lines(spark, {"a.csv": [HEADER, "2020-01-01,TR,İzmir,pm25,5,1,9,4,2", "2020-01-01,TR,İzmir,pm25,5,1,9,4,2"]})
    schemas = spark.createDataFrame([("airq.history-value", 1, 3, SCHEMA_V1)],
                                    "subject string, version int, schema_id int, schema string")
    out = history_csv.to_messages(history_csv.normalize(lines), schemas).collect()
    assert len(out) == 2 and len({bytes(r["key"]) for r in out}) == 2
    for r in out:
        assert len(bytes(r["key"]).decode()) == 36
        sid, reason, fields = decode_frame(bytes(r["value"]), {3: layout_from_schema(SCHEMA_V1)})
        assert (sid, reason) == (3, None) and fields["city"] == "İzmir"


def test_folder_of_files_equals_landed_lines(spark, tmp_path):
    files = {
        "a.csv": ["\ufeff" + HEADER + "\r", "2020-01-01,NA,Quito,pm25,5,1,9,4,2\r", "2020-01-02,TR,X,pm25,5,1,9,,2\r", ""],
        "b.csv": ["City,Date,Country,Specie,median,count,min,max,variance", '"Lima, Sur",2020-01-03,PE,o3,7,3,1,9,1'],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
    from_files = history_csv.file_lines(spark, str(tmp_path / "in"), base=str(tmp_path / "in"))
    from_table = _lines(spark, files)
    for job in (history_csv.normalize, history_csv.rejects):
        got, want = job(from_files), job(from_table)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert history_csv.normalize(from_files).count() == 2


def test_line_numbers_hold_when_cores_change(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n in range(6):
        (tmp_path / "in" / f"{n}.csv").write_text("\n".join(f"{n} {i}" for i in range(1, 3000)), encoding="utf-8")
    lines = history_csv.file_lines(spark, str(tmp_path / "in"), base=str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        wrong = lines.where(F.col("line") != F.concat_ws(" ", F.substring("file_name", 1, 1), "line_no"))
        assert lines.count() == 6 * 2999 and wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism") if before is None else spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
