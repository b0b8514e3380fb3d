import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.functions.avro import Layout, encode_record, frame
from airlens.operators import history_csv
from airlens.streaming import jobs

FIELDS = ["date", "country", "city", "specie", "count", "min", "max", "median", "variance"]
V1 = Layout(tuple((n, "string") for n in FIELDS))
V2 = Layout(V1.fields + (("station", "optional_string"),))


def _schema_text(layout):
    parts = [f'{{"name":"{n}","type":"string"}}' if k == "string"
             else f'{{"name":"{n}","type":["null","string"],"default":null}}' for n, k in layout.fields]
    return '{"type":"record","name":"daily_summary","fields":[' + ",".join(parts) + "]}"


def _schemas(spark):
    return spark.createDataFrame(
        [("airq.history-value", 1, 3, _schema_text(V1)), ("airq.history-value", 2, 7, _schema_text(V2))],
        "subject string, version int, schema_id int, schema string")


def _land(spark, folder, name, records, layout=V1, sid=3):
    """Write history messages (offset, median, station) as one landed Parquet file."""
    rows = [(o, "2020-01-01", "TR", "X", "pm25", "5", "1", "200", m, "2", st) for o, m, st in records]
    df = spark.createDataFrame(rows, "offset bigint, " + ", ".join(f"{n} string" for n in FIELDS) + ", station string")
    msgs = df.select(
        F.lit(None).cast("binary").alias("key"), frame(sid, encode_record(layout)).alias("value"),
        F.lit("airq.history").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(dt.datetime(2021, 1, 1)).alias("timestamp"), F.lit(0).alias("timestampType"))
    msgs.coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_alerts_restart_and_replay(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, "f1", [(1, "75", None), (2, "50", None), (3, "119.9", None), (3, "119.9", None)])
    table, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")

    def run(table, ck):
        jobs.deliver_alerts(_stream(spark, landing), _schemas(spark), table, ck, available_now=True).awaitTermination()
        return jobs.read_batches(spark, table, "topic string, partition int, offset bigint, value string")

    first = run(table, ck).collect()
    assert sorted(r["offset"] for r in first) == [1, 3]
    assert first[0]["value"].startswith('{"date":"2020-01-01","country":"TR"')
    assert run(table, ck).count() == 2
    _land(spark, landing, "f2", [(4, "61", None)])
    assert sorted(r["offset"] for r in run(table, ck).collect()) == [1, 3, 4]
    assert run(str(tmp_path / "alerts2"), str(tmp_path / "ck2")).count() == 3


def test_archive_upsert_is_idempotent_and_evolves(spark, tmp_path):
    prior = spark.createDataFrame(
        [("airq.history", 0, 1, "2019-12-31", "TR", "X", "pm25", "5", "1", "9", "old", "2", None),
         ("airq.history", 0, 9, "2019-12-31", "TR", "X", "pm25", "5", "1", "9", "keep", "2", None)],
        "topic string, partition int, offset bigint, date string, country string, city string, specie string, "
        "count string, min string, max string, median string, variance string, station string").drop("station")
    path = str(tmp_path / "archive")
    jobs.create_archive(prior, path)
    landing = str(tmp_path / "landing")
    _land(spark, landing, "f1", [(1, "new", None), (2, "75", None)])
    _land(spark, landing, "f2", [(3, "80", "st-1")], layout=V2, sid=7)

    def load(ck):
        jobs.archive_messages(_stream(spark, landing), _schemas(spark), path, str(tmp_path / "rej"),
                              ck, available_now=True).awaitTermination()
        return {r["offset"]: (r["median"], r["station"]) for r in jobs.read_archive(spark, path).collect()}

    once = load(str(tmp_path / "ck1"))
    assert once == {1: ("new", None), 2: ("75", None), 3: ("80", "st-1"), 9: ("keep", None)}
    assert load(str(tmp_path / "ck2")) == once


def test_archive_gains_a_column_for_a_new_record_field(spark, tmp_path):
    v3 = Layout(V2.fields + (("unit", "optional_string"),))
    schemas = _schemas(spark).unionByName(spark.createDataFrame(
        [("airq.history-value", 3, 8, _schema_text(v3))], "subject string, version int, schema_id int, schema string"))
    path = str(tmp_path / "archive")
    landing = str(tmp_path / "landing")
    _land(spark, landing, "f1", [(1, "75", None)])
    jobs.archive_messages(_stream(spark, landing), _schemas(spark), path, str(tmp_path / "rej"),
                          str(tmp_path / "ck1"), available_now=True).awaitTermination()
    rows = [(o, "2020-01-01", "TR", "X", "pm25", "5", "1", "200", "80", "2", None, "ug/m3") for o in (2,)]
    df = spark.createDataFrame(rows, "offset bigint, " + ", ".join(f"{n} string" for n in v3.names))
    df.select(F.lit(None).cast("binary").alias("key"), frame(8, encode_record(v3)).alias("value"),
              F.lit("airq.history").alias("topic"), F.lit(0).alias("partition"), "offset",
              F.lit(dt.datetime(2021, 1, 1)).alias("timestamp"), F.lit(0).alias("timestampType")
              ).coalesce(1).write.parquet(os.path.join(landing, "f2"))
    jobs.archive_messages(_stream(spark, landing), schemas, path, str(tmp_path / "rej"),
                          str(tmp_path / "ck1"), available_now=True).awaitTermination()
    got = {r["offset"]: r["unit"] for r in jobs.read_archive(spark, path).collect()}
    assert got == {1: None, 2: "ug/m3"}


def test_csv_stream_equals_batch(spark, tmp_path):
    header = "Date,Country,City,Specie,count,min,max,median,variance"
    files = {"landing/a.csv": [header, "2020-01-01,TR,X,pm25,5,1,9,4,2", "2020-01-01,TR,X,pm25,5,1,9,,2", ""],
             "landing/b.csv": ["City,Date,Country,Specie,median,count,min,max,variance", "Lima,2020-01-02,PE,o3,7,3,1,9,1"]}
    for name, lines in files.items():
        os.makedirs(tmp_path / "landing", exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    rows, rejects = str(tmp_path / "rows"), str(tmp_path / "rejects")
    lines = jobs.csv_files(spark, str(tmp_path / "landing"), base=str(tmp_path))
    jobs.ingest_csv(lines, rows, rejects, str(tmp_path / "ck"), available_now=True).awaitTermination()
    streamed = {tuple(r) for r in jobs.read_batches(spark, rows).select("file_name", "line_no", *FIELDS).collect()}
    table = [(n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)]
    batch = history_csv.normalize(spark.createDataFrame(table, "file_name string, line_no int, line string"))
    assert streamed == {tuple(r) for r in batch.collect()} and len(streamed) == 2
    assert jobs.read_batches(spark, rejects).count() == 1


def test_csv_lines_numbered_across_splits(spark, tmp_path):
    header = "Date,Country,City,Specie,count,min,max,median,variance"
    lines = [header] + [f"2020-01-{1 + i % 28:02d},TR,City {i},pm25,{i},1,9,{i % 97},2\r" for i in range(3000)]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "big.csv").write_text("\n".join(lines), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        stream = jobs.csv_files(spark, str(tmp_path / "landing"), base=str(tmp_path))
        rows, rejects = str(tmp_path / "rows"), str(tmp_path / "rejects")
        jobs.ingest_csv(stream, rows, rejects, str(tmp_path / "ck"), available_now=True).awaitTermination()
        got = {r["line_no"]: r["city"] for r in jobs.read_batches(spark, rows).collect()}
        splits = spark.read.option("lineSep", "\n").text(str(tmp_path / "landing")).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert splits > 10
    assert got == {i + 2: f"City {i}" for i in range(3000)}


LIVE = Layout(tuple((n, "string") for n in ["timestamp", "city", "pm25", "h", "t", "w"]))


def _land_live(spark, folder, name, readings):
    """Write live-topic messages (offset, epoch seconds, pm25) as one landed Parquet file."""
    rows = [(o, str(ts), "Quito", p, "1", "1", "1") for o, ts, p in readings]
    df = spark.createDataFrame(rows, "offset bigint, " + ", ".join(f"{n} string" for n in LIVE.names))
    msgs = df.select(
        F.lit(None).cast("binary").alias("key"), frame(5, encode_record(LIVE)).alias("value"),
        F.lit("airq.live").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(dt.datetime(2021, 1, 1)).alias("timestamp"), F.lit(0).alias("timestampType"))
    msgs.coalesce(1).write.parquet(os.path.join(folder, name))


def test_hourly_window_updated_by_late_reading(spark, tmp_path):
    live_text = '{"type":"record","name":"r","fields":[' + ",".join(
        f'{{"name":"{n}","type":"string"}}' for n in LIVE.names) + "]}"
    schemas = spark.createDataFrame([("airq.live-value", 1, 5, live_text)],
                                    "subject string, version int, schema_id int, schema string")
    landing = str(tmp_path / "landing")
    ten, eleven = 1609495200, 1609498800  # 2021-01-01 10:00 and 11:00 UTC
    _land_live(spark, landing, "a", [(0, ten + 60, "50"), (1, eleven + 60, "70")])
    _land_live(spark, landing, "b", [(2, ten + 1800, "90"), (2, ten + 1800, "90")])
    table = str(tmp_path / "windows")
    stream = _stream(spark, landing)
    jobs.hourly_windows(stream, schemas, table, str(tmp_path / "ck"), available_now=True).awaitTermination()
    got = {r["window_start"].hour: (r["readings"], r["mean_pm25"], r["max_pm25"])
           for r in jobs.latest_windows(spark, table).collect()}
    assert got == {10: (2, 70.0, 90.0), 11: (1, 70.0, 70.0)}
    assert spark.read.parquet(table).count() == 2


def test_feed_stream_restart_adds_nothing(spark, tmp_path):
    payload = ('{"status":"ok","data":{"time":{"v":1},"iaqi":{"pm25":{"v":5},"h":{"v":1},'
               '"t":{"v":1},"w":{"v":1}}}}')
    rows = [(i, "Quito", dt.datetime(2021, 7, 1, 0, i), 200, payload if i % 3 else "<html>") for i in range(6)]
    schema = "fetch_id bigint, city string, fetched_at timestamp, http_status int, payload string"
    landing = str(tmp_path / "responses")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(landing)
    readings, rejects, ck = str(tmp_path / "r"), str(tmp_path / "x"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(landing)
        jobs.feed_readings(stream, readings, rejects, ck, available_now=True).awaitTermination()
        return jobs.read_batches(spark, readings).count(), jobs.read_batches(spark, rejects).count()

    assert run() == (4, 2)
    assert run() == (4, 2)
