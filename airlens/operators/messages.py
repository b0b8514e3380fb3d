"""Topic messages: decoding, rejects and audits of the landed envelopes.

Messages carry Kafka's envelope (key, value, topic, partition, offset, timestamp,
timestampType). A value is the magic byte 0, a 4-byte big-endian schema id and an
Avro body. Decoding checks each part and reads the body with the schema its header
names, so every position either decodes or is returned as a reject with a reason.
Audits are column expressions and aggregations keyed on the message position; the
byte walk of decoding is an Arrow UDF that reads whole batches at once.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.avro import Layout, decode_frames, encode_record, frame
from airlens.sources import registry

HISTORY_TOPIC = "airq.history"
LIVE_TOPIC = "airq.live"
POSITION = ["topic", "partition", "offset"]

SUMMARY_FIELDS = ["date", "country", "city", "specie", "count", "min", "max", "median", "variance"]
HISTORY_FIELDS = SUMMARY_FIELDS + ["station"]
LIVE_FIELDS = ["timestamp", "city", "pm25", "h", "t", "w"]

# Reject reasons. A value whose strings are laid out correctly but are not UTF-8 is
# ``utf8``; any other structural fault of the body is ``body``.
REASONS = ["null", "short", "magic", "unknown_schema", "utf8", "body"]

# Offsets per block when a partition's offsets are split for parallel scans.
OFFSET_BLOCK = 1 << 20


def dedup_positions(df: DataFrame) -> DataFrame:
    """Keep one row per message position; a position landed twice holds identical rows.

    Dealing the rows by position first leaves one sort: without it, Spark sorts the
    payloads before the shuffle as well."""
    if not df.isStreaming:
        df = df.repartition(*POSITION)
    return df.dropDuplicates(POSITION)


def topic_layouts(schemas: DataFrame, topics: list[str],
                  skip_unsupported: bool = False) -> dict[str, dict[int, Layout]]:
    """Layouts per topic and schema id, from each topic's value subject."""
    return {t: registry.layouts(schemas, registry.subject_of(t), skip_unsupported) for t in topics}


def record_fields(layouts: dict[int, Layout]) -> list[str]:
    """Every field the given layouts declare: the daily-summary fields first, then the
    others in the order their schemas (by id) introduce them."""
    fields = list(SUMMARY_FIELDS)
    for sid in sorted(layouts):
        fields += [n for n in layouts[sid].names if n not in fields]
    return fields


def decode(messages: DataFrame, layouts: dict[str, dict[int, Layout]],
           fields: list[str]) -> DataFrame:
    """Check and decode every message value.

    Adds ``schema_id`` (int, null when the header is incomplete), ``reason`` (null for
    a well-formed value, else one of ``REASONS``) and one column per
    name in ``fields``, null where the row's schema lacks it or the value is rejected.
    Each topic's values are read with the layouts registered under its subject.

    The byte walk runs in an Arrow UDF, one field of a whole batch at a time, and
    the work is spread over all partitions of the input.
    """
    out_type = T.StructType(
        [T.StructField("schema_id", T.IntegerType()), T.StructField("reason", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
    )
    names = [f.name for f in out_type.fields]

    @F.arrow_udf(out_type)
    def _decode(topic: pa.Array, value: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(decode_frames(value, topic, layouts, fields), names)

    # Marked non-deterministic so that the optimizer never copies the UDF into a pushed
    # filter: each value is decoded exactly once, whatever is selected or filtered later.
    decoder = _decode.asNondeterministic()
    return messages.withColumn("_decoded", decoder("topic", "value")).select(
        *messages.columns, *[F.col("_decoded")[n].alias(n) for n in names])


def reading_time(c: Column) -> Column:
    """Epoch seconds text as a UTC timestamp; null unless the text is a whole number in range."""
    secs = F.when(c.rlike(r"^[+-]?\d+\z"), c.try_cast("bigint"))
    return F.when(F.abs(secs) <= 253402300799, F.timestamp_seconds(secs))


def history_records(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Decoded daily summaries of the history topic, one row per well-formed position.

    Positions are de-duplicated before decoding: the shuffle on position is needed
    anyway, duplicates are not decoded twice, and the decoder then runs with the
    shuffle's parallelism whatever the layout of the landed files.
    """
    hist = dedup_positions(messages.where(F.col("topic") == HISTORY_TOPIC).drop("key"))
    decoded = decode(hist, topic_layouts(schemas, [HISTORY_TOPIC]), HISTORY_FIELDS)
    return (decoded.where(F.col("reason").isNull())
            .select(*POSITION, "timestamp", "schema_id", *HISTORY_FIELDS))


def live_readings(messages: DataFrame, schemas: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded live readings of the live topic, one row per well-formed position.

    The envelope's create time becomes ``message_time``; the record's own
    ``timestamp`` text is kept and also read as ``reading_time``. Streams pass
    ``dedup=False`` and de-duplicate with their own state.
    """
    live = (messages.where(F.col("topic") == LIVE_TOPIC).drop("key")
            .withColumnRenamed("timestamp", "message_time"))
    if dedup:
        live = dedup_positions(live)
    decoded = decode(live, topic_layouts(schemas, [LIVE_TOPIC]), LIVE_FIELDS)
    return decoded.where(F.col("reason").isNull()).select(
        *POSITION, "message_time", "timestamp",
        reading_time(F.col("timestamp")).alias("reading_time"),
        "city", "pm25", "h", "t", "w",
    )


def rejects(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Positions of every topic whose value does not decode, with the first failed check.

    Each topic is read with the schemas of its own value subject; a topic without one
    rejects every framed value as ``unknown_schema``, as does a schema the flat-record
    reader does not support.
    """
    layouts = topic_layouts(schemas, registry.value_topics(schemas), skip_unsupported=True)
    decoded = decode(dedup_positions(messages.drop("key")), layouts, [])
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")


def recovered(messages: DataFrame, schemas: DataFrame, topic: str = HISTORY_TOPIC) -> DataFrame:
    """Records of a topic whose only fault is a schema id that its subject doesn't know.

    Each body is tried as one record of every version, latest first; ``version`` is the first
    that fits. Bodies that fit none stay rejected."""
    unknown = rejects(messages.where(F.col("topic") == topic), schemas).where(F.col("reason") == "unknown_schema")
    versions = registry.versions(schemas, registry.subject_of(topic))
    names = ["version", *HISTORY_FIELDS]
    kind = T.StructType([T.StructField("version", T.IntegerType()), *(T.StructField(f, T.StringType()) for f in HISTORY_FIELDS)])

    @F.arrow_udf(kind)
    def _fit(value: pa.Array) -> pa.Array:
        topics = pa.array([topic] * len(value), pa.string())
        ids = decode_frames(value, topics, {}, [])[0].unique().to_pylist()
        found = [pa.nulls(len(value), pa.int32()), *(pa.nulls(len(value), pa.string()) for _ in HISTORY_FIELDS)]
        for version, layout in versions:
            _, reason, *texts = decode_frames(value, topics, {topic: dict.fromkeys(ids, layout)}, HISTORY_FIELDS)
            fits = pc.and_(reason.is_null(), found[0].is_null())
            found = [pc.if_else(fits, new, old) for new, old in zip([pa.scalar(version, pa.int32()), *texts], found, strict=True)]
        return pa.StructArray.from_arrays(found, names)

    fitted = unknown.withColumn("_r", _fit.asNondeterministic()("value"))
    return fitted.where(F.col("_r.version").isNotNull()).select(*POSITION, *[f"_r.{n}" for n in names])


def position_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct positions, deliveries, redeliveries, gaps."""
    per_offset = messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    return (per_offset.groupBy("topic", "partition").agg(
                F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                F.count(F.lit(1)).alias("positions"), F.sum("n").alias("deliveries"),
                F.sum((F.col("n") > 1).cast("long")).alias("redelivered"))
            .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")))


def late(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Positions whose create time is earlier than any earlier offset's in their partition.

    The running maximum is a parallel prefix scan: offsets are cut into blocks, each
    block's maximum is carried forward over the (few) blocks of its partition, and the
    per-row window runs within one block. No task ever holds a whole topic partition.
    """
    pos = dedup_positions(messages.select(*POSITION, "timestamp")).withColumn(
        "block", F.floor(F.col("offset") / block))
    blocks = pos.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = blocks.select("topic", "partition", "block", F.max("bmax").over(before).alias("carried"))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = F.greatest(F.max("timestamp").over(within), F.col("carried"))
    return (pos.join(carried, ["topic", "partition", "block"])
            .withColumn("reached", reached)
            .where(F.col("timestamp") < F.col("reached"))
            .select(*POSITION, "timestamp", "reached",
                    (F.unix_micros("reached") - F.unix_micros("timestamp")).alias("lag_us")))


UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def key_audit(messages: DataFrame) -> DataFrame:
    """Per topic: positions, null keys, keys not in UUID text form, keys reused by positions."""
    pos = dedup_positions(messages.select(*POSITION, "key"))
    text = F.col("key").cast("string")
    uuid_like = F.coalesce(F.is_valid_utf8(text) & text.rlike(UUID_PATTERN), F.lit(False))
    per_topic = pos.groupBy("topic").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("key").isNull().cast("long")).alias("null_keys"),
        F.sum((F.col("key").isNotNull() & ~uuid_like).cast("long")).alias("malformed_keys"))
    reused = (pos.where(F.col("key").isNotNull()).groupBy("topic", "key")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .groupBy("topic").agg(F.count(F.lit(1)).alias("reused_keys")))
    return (per_topic.join(reused, "topic", "left")
            .select("topic", "positions", "null_keys", "malformed_keys",
                    F.coalesce("reused_keys", F.lit(0)).cast("long").alias("reused_keys")))


def schema_usage(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Per topic and schema id of decoded positions: count, time span and offset span."""
    layouts = topic_layouts(schemas, [HISTORY_TOPIC, LIVE_TOPIC])
    decoded = decode(dedup_positions(messages.drop("key")), layouts, [])
    ok = decoded.where(F.col("reason").isNull()).select(*POSITION, "timestamp", "schema_id")
    return ok.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("positions"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def summaries_as_messages(archive: DataFrame, schemas: DataFrame, topic: str = HISTORY_TOPIC,
                          version: int | None = None) -> DataFrame:
    """Archive rows framed as Avro values of the topic's latest (or given) schema version."""
    sid, layout = registry.layout_of(schemas, registry.subject_of(topic), version)
    return archive.select(*POSITION, frame(sid, encode_record(layout)).alias("value"))
