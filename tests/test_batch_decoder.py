"""The batch decoder against the reader of single values."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from airlens.functions.avro import OPTIONAL_STRING, STRING, Layout, decode_frame, decode_frames

LAYOUTS = {"h": {3: Layout((("a", STRING), ("b", STRING))),
                 7: Layout((("a", STRING), ("c", OPTIONAL_STRING), ("b", STRING)))},
           "l": {5: Layout((("b", STRING),))}}
FIELDS = ["a", "b", "c", "other"]


def check(values, topics, layouts=LAYOUTS, fields=FIELDS):
    found = decode_frames(pa.array(values, pa.binary()), pa.array(topics, pa.string()), layouts, fields)
    expected = []
    for topic, value in zip(topics, values, strict=True):
        sid, reason, record = decode_frame(value, layouts.get(topic, {}))
        expected.append((sid, reason, *[record.get(f) for f in fields]))
    assert list(zip(*[x.to_pylist() for x in found], strict=True)) == expected
    return {x[1] for x in expected}


def test_random_bytes_made_up_for_the_test():
    rng = random.Random(11)
    pieces = [b"\0", b"\2", b"\4ab", b"\4\xc3\xa9", b"\4\xff\xfe", b"\2\xc3", b"\1", b"\x80\1" + b"x" * 64, b"\x80\0",
              b"\x80" * 9 + b"\0", b"\x80" * 9 + b"\1", b"\x80" * 9 + b"\2", b"\x80" * 10, b"\xff" * 9 + b"\1"]
    values = [None, b"", b"\0\0\0\0", b"\1\0\0\0\3", b"\0\xff\xff\xff\xff"]
    for _ in range(20000):
        head = bytes([rng.random() < 0.02, 0, 0, 0, rng.choice([3, 5, 7, 7, 42])])
        values.append(head + b"".join(rng.choices(pieces, k=rng.randint(0, 4))))
    reasons = check(values, [rng.choice(["h", "h", "l", "x", None]) for _ in values])
    assert reasons == {None, "null", "short", "magic", "unknown_schema", "utf8", "body"}
    check([], [])
    check([None], ["h"])


def test_every_landed_message(spark, data_dir):
    from airlens.operators.messages import topic_layouts
    from airlens.sources import registry

    schemas = spark.read.parquet(os.path.join(data_dir, "aq_schemas.parquet"))
    layouts = topic_layouts(schemas, registry.value_topics(schemas), skip_unsupported=True)
    rows = pq.read_table(os.path.join(data_dir, "aq_messages.parquet"), columns=["topic", "value"])
    fields = sorted({f for x in layouts.values() for layout in x.values() for f in layout.names})
    check(rows["value"].to_pylist(), rows["topic"].to_pylist(), layouts, fields)
