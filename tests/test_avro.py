from airlens.functions.avro import Layout, decode_frame, encode_record, frame, layout_from_schema
from airlens.operators import messages

SUMMARY = Layout(tuple((n, "string") for n in
                       ["date", "country", "city", "specie", "count", "min", "max", "median", "variance"]))
HISTORY_V2 = Layout(SUMMARY.fields + (("station", "optional_string"),))
LIVE = Layout(tuple((n, "string") for n in ["timestamp", "city", "pm25", "h", "t", "w"]))

# Bodies as Apache Avro's Java encoder writes them.
GOLDEN = [
    (SUMMARY, ["2020-01-01", "TR", "İzmir", "pm25", "24", "10.0", "150.0", "75.0", "12.5"],
     "14323032302d30312d30310454520cc4b07a6d697208706d32350432340831302e300a3135302e300837352e300831322e35"),
    (LIVE, ["1600000000", "Quito", "57", "80.5", "-3", "1.5"],
     "14313630303030303030300a517569746f0435370838302e35042d3306312e35"),
]


def _encode(spark, layout, values):
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{n} string" for n in layout.names))
    return df.select(encode_record(layout).alias("b")).first()["b"]


def test_golden_bodies(spark):
    for layout, values, hexbody in GOLDEN:
        assert bytes(_encode(spark, layout, values)).hex() == hexbody
        sid, reason, fields = decode_frame(bytes.fromhex("0000000007" + hexbody), {7: layout})
        assert (sid, reason) == (7, None) and [fields[n] for n in layout.names] == values


def test_lengths_round_trip(spark):
    for size in (0, 1, 63, 64, 8191, 8192, 10000):
        values = ["x" * size] + ["é"] * 8
        body = bytes(_encode(spark, SUMMARY, values))
        assert decode_frame(b"\x00\x00\x00\x00\x03" + body, {3: SUMMARY})[2] == dict(zip(SUMMARY.names, values))


def test_optional_station(spark):
    rows = [tuple(["d"] * 9 + [None]), tuple(["d"] * 9 + ["st-1"])]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in HISTORY_V2.names))
    values = [bytes(r["v"]) for r in df.select(frame(7, encode_record(HISTORY_V2)).alias("v")).collect()]
    assert values[0][:5] == b"\x00\x00\x00\x00\x07" and values[0][-1:] == b"\x00"
    assert decode_frame(values[0], {7: HISTORY_V2})[2]["station"] is None
    assert decode_frame(values[1], {7: HISTORY_V2})[2]["station"] == "st-1"


def test_reject_reasons():
    good = bytes.fromhex("0000000007" + GOLDEN[1][2])
    layouts = {7: LIVE}
    assert decode_frame(None, layouts)[1] == "null"
    assert decode_frame(b"\x00\x00\x00", layouts)[1] == "short"
    assert decode_frame(b"\x01" + good[1:], layouts)[1] == "magic"
    assert decode_frame(good[:1] + b"\x00\x00\x00\x2a" + good[5:], layouts)[1] == "unknown_schema"
    assert decode_frame(good[:-2], layouts)[1] == "body"
    assert decode_frame(good + b"\x00", layouts)[1] == "body"
    assert decode_frame(good[:5] + b"\x01" + good[6:], layouts)[1] == "body"  # negative length
    bad_utf8 = good[:5] + b"\x02\xff" + bytes.fromhex(GOLDEN[1][2])[11:]
    assert decode_frame(bad_utf8, layouts)[1] == "utf8"


def test_decode_dataframe_rejects_and_dedup(spark):
    good = bytes.fromhex("0000000005" + GOLDEN[1][2])
    rows = [("airq.live", 0, 0, good), ("airq.live", 0, 0, good), ("airq.live", 0, 1, None),
            ("airq.live", 0, 2, b"\x00\x00\x00\x00\x2a\x00"), ("airq.live", 0, 3, good[:-1])]
    df = spark.createDataFrame(
        [(None, v, t, p, o, None, 0) for t, p, o, v in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    schema_text = ('{"type":"record","name":"r","fields":[' + ",".join(
        f'{{"name":"{n}","type":"string"}}' for n in LIVE.names) + "]}")
    schemas = spark.createDataFrame([("airq.live-value", 1, 5, schema_text)],
                                    "subject string, version int, schema_id int, schema string")
    assert layout_from_schema(schema_text) == LIVE
    readings = messages.live_readings(df, schemas).collect()
    assert len(readings) == 1 and readings[0]["city"] == "Quito"
    assert str(readings[0]["reading_time"]) == "2020-09-13 12:26:40"
    reasons = {r["offset"]: r["reason"] for r in messages.rejects(df, schemas).collect()}
    assert reasons == {1: "null", 2: "unknown_schema", 3: "body"}


def test_union_branch_must_be_a_single_known_byte(spark):
    body = bytes(_encode(spark, SUMMARY, ["d"] * 9))
    head = b"\x00\x00\x00\x00\x07"
    assert decode_frame(head + body + b"\x00", {7: HISTORY_V2})[1] is None
    assert decode_frame(head + body + b"\x02\x02x", {7: HISTORY_V2})[2]["station"] == "x"
    assert decode_frame(head + body + b"\x80\x00", {7: HISTORY_V2})[1] == "body"
    assert decode_frame(head + body + b"\x04", {7: HISTORY_V2})[1] == "body"
    assert decode_frame(head + body, {7: HISTORY_V2})[1] == "body"


def test_rejects_survive_unsupported_schemas(spark):
    good = bytes.fromhex("0000000005" + GOLDEN[1][2])
    schema_text = ('{"type":"record","name":"r","fields":[' + ",".join(
        f'{{"name":"{n}","type":"string"}}' for n in LIVE.names) + "]}")
    schemas = spark.createDataFrame(
        [("airq.live-value", 1, 5, schema_text),
         ("other-value", 1, 11, '{"type":"record","name":"o","fields":[{"name":"n","type":"long"}]}')],
        "subject string, version int, schema_id int, schema string")
    df = spark.createDataFrame(
        [(None, good, "airq.live", 0, 0, None, 0), (None, b"\x00\x00\x00\x00\x0b\x02", "other", 0, 0, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    reasons = {r["topic"]: r["reason"] for r in messages.rejects(df, schemas).collect()}
    assert reasons == {"other": "unknown_schema"}
