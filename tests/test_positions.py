"""Stream de-duplication by offset intervals."""

import random

import numpy as np
from pyspark.sql import functions as F

from airlens.streaming import positions

KIND = "topic string, partition int, offset long, value string"


def test_intervals_equal_a_set():
    rng = random.Random(1)
    seen, plain = np.zeros((0, 2), np.int64), set()
    for _ in range(60):
        offsets = np.array([rng.randint(0, 300) for _ in range(rng.randint(1, 12))])
        assert positions.is_seen(seen, offsets).tolist() == [x in plain for x in offsets.tolist()]
        seen, plain = positions.with_offsets(seen, offsets), plain | set(offsets.tolist())
        assert [x for a, b in seen.tolist() for x in range(a, b + 1)] == sorted(plain)
        assert all(b + 1 < c for (_, b), (c, _) in zip(seen.tolist(), seen.tolist()[1:], strict=False))


def test_each_position_once_and_state_shrinks(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    block = positions.OFFSET_BLOCK
    batches = [[0, 1, 1, 5, 9, block], [9, 3, 2, 7], [8, 6, 4, 0, 5, block]]
    sizes = []
    for offsets in batches:
        rows = [("t", p, o, str(o)) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, KIND).coalesce(1).write.mode("append").parquet(landing)
        stream = positions.first_deliveries(spark.readStream.schema(KIND).parquet(landing), F.col("offset") % 3 != 1)
        # Each batch is a restart on the same checkpoint.
        stream.writeStream.option("checkpointLocation", checkpoint).option("path", out).trigger(availableNow=True).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint).select("value.groupState.seen").collect()
        sizes.append(sorted(len(x.seen) // 16 for x in state))
    found = sorted((x.partition, x.offset, x.value) for x in spark.read.parquet(out).collect())
    assert found == [(p, o, str(o)) for p in (0, 1) for o in [*range(10), block] if o % 3 != 1]
    assert sizes == [[1, 1, 3, 3], [1, 1, 4, 4], [1, 1, 1, 1]]
