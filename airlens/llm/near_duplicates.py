"""Near-duplicate documents by MinHash with tensored banding.

A table key of the usual banding takes as many minhashes as it has parts, and every table
its own. Here the keys of all tables are combined from two small collections: with 10 band
hashes in each, their pairs make 100 tables, for the price of 20 bands instead of 200.
Documents that meet in a table are compared on sketches: all their minhashes, and the parity
of the shingles that fall on each of 2,048 bits. Bits that differ never outnumber the shingles
that differ, so this bound rules out pairs without losing a link. What may be similar is
confirmed on the full sets of shingles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import ROW, numbered, table
from airlens.llm.words import NOT_SPACE, mix, pieces, runs, text_bytes, words
from airlens.operators.graph import components
from airlens.session import stored

SHINGLE_WORDS = 5
#: Band hashes in each of the two collections, and minhashes in each band. Two documents meet
#: in a table with a chance of 99.98 % at a similarity of 0.85, and of 99.8 % at 0.8.
BANDS, BAND_ROWS = 10, 3
MINHASHES = 2 * BANDS * BAND_ROWS
#: 32-bit words of the parity bits.
PARITY = 64
#: Documents of one bucket that a task compares with each other, or with as many others.
BLOCK = 1000
#: Neighbours in a bucket that each document is tried with before all others.
TRIED_FIRST = 16

_FACTORS = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
_FINGERPRINT = f"{ROW} long, doc_id long, n_shingles long, node long, sketch binary, bands array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles. A text of fewer words is one
    shingle; one without words has none."""
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets):
        found = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], NOT_SPACE)
        for start, end in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            own = found.hashes[start:end]
            own = np.sort(runs(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own
            yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least product of any shingle with each factor, modulo 2^32: each factor orders
    the shingles anew."""
    low = np.full(MINHASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at : at + 4096].astype(np.uint32) * _FACTORS).min(1), out=low)
    return low


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it."""
    counts = np.bincount((shingles % np.uint64(32 * PARITY)).astype(np.int64), minlength=32 * PARITY)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint32)


def shared_minhashes(similarity: int) -> int:
    """Documents of this similarity share fewer minhashes about once in 30,000 times."""
    share = similarity / 100
    return int(MINHASHES * (share - 4 * (share * (1 - share) / MINHASHES) ** 0.5))


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Whether the documents of two tables of sketches, row by row, need to be compared in full."""
    near = (a[:, :MINHASHES] == b[:, :MINHASHES]).sum(1) >= shared_minhashes(similarity)
    differ = np.bitwise_count(a[:, MINHASHES:-1] ^ b[:, MINHASHES:-1]).sum(1, dtype=np.int64)
    sizes = a[:, -1].astype(np.int64) + b[:, -1]
    return near & ((100 + similarity) * differ <= (100 - similarity) * sizes)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, sketches, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None), sketches.append(None), bands.append(None)
                continue
            low = minhashes(shingles)
            parts = low.astype(np.uint64).reshape(2 * BANDS, BAND_ROWS)
            bands.append(mix(parts[:, 0] << np.uint64(32) | parts[:, 1]) ^ mix(parts[:, 2] + np.uint64(1)))
            nodes.append(mix(shingles).sum(dtype=np.uint64).astype(np.int64))
            sketches.append(np.r_[low, parity_bits(shingles), np.uint32(len(shingles))].tobytes())
        bands = pa.array([None if x is None else x.astype(np.int64) for x in bands], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(ROW), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(sketches, pa.binary()), bands],
            names=[ROW, "doc_id", "n_shingles", "node", "sketch", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], names=["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= similarity * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _meeting(batches: Iterator[pa.RecordBatch], reach: int | None, similarity: int) -> Iterator[pa.RecordBatch]:
    """The pairs of a bucket's documents (or between two blocks of them) that may be similar
    and lie in different components, at most ``reach`` rows apart if it is given. The rows come
    sorted by bucket and node; the last bucket of a batch waits for the next one."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks() if rest or batch else None
        if rows is None or not len(rows):
            continue
        key, left, right, block, node, component = (
            rows.column(x).to_numpy() for x in ("key", "left", "right", "block", "node", "component"))
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1]), True])
        done = len(rows) if batch is None else int(new[-2])
        rest = rows.slice(done).combine_chunks().to_batches()[0] if done < len(rows) else None
        if not done:
            continue
        end = np.repeat(new[1:], np.diff(new))[:done]
        sketches = np.frombuffer(b"".join(rows.column("sketch").slice(0, done).to_pylist()), np.uint32).reshape(done, -1)
        at, step = np.arange(done), 1
        while (reach is None or step <= reach) and len(at := at[at + step < end[at]]):
            other = at + step
            try_ = (component[at] != component[other]) & ((left[at] == right[at]) | (block[at] != block[other]))
            a, b = at[try_], other[try_]
            near = may_be_similar(sketches[a], sketches[b], similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(f(node[a[near]], node[b[near]]), pa.int64()) for f in (np.minimum, np.maximum)], names=["a", "b"])
            step += 1


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .mapInArrow(lambda batches: _similar(batches, similarity), "a long, b long"), "similar")


def _still_apart(buckets: DataFrame, labels: DataFrame, sketches: DataFrame, reach: int | None, similarity: int) -> DataFrame:
    """Pairs to try, from the buckets whose documents lie in several components."""
    labelled = buckets.join(labels, "node")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    split = (labelled.join(mixed.select("key"), "key").join(sketches, "node")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))
    return (split.select("key", "left", "right", "block", "node", "component", "sketch")
            .repartition("key", "left", "right").sortWithinPartitions("key", "left", "right", "node")
            .mapInArrow(lambda batches: _meeting(batches, reach, similarity), "a long, b long").distinct())


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``(node, component)`` of nodes after some more links between them. Only
    the links from one component to another are followed."""
    named = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    across = stored(links.join(named("a"), "a").join(named("b"), "b").where("a_component <> b_component")
                    .select(F.col("a_component").alias("a"), F.col("b_component").alias("b")).distinct(), "across")
    if not across.take(1):
        return labels
    moved = components(across).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(labels.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "components")


def near_duplicates(docs: DataFrame, similarity: int) -> DataFrame:
    """The component of every row of ``docs (doc_id, text, ...)``, where documents are linked
    from a ``similarity`` in hundredths: the share of their shingles that both have.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    lead to), ``kept`` (this row stands for its component: the one with the smallest
    doc_id, or of repeated rows the first) and the row's number. Texts that are null or
    have no words link with nothing. Null doc_ids come last, and a component that has no
    other has a null id.

    Texts with equal sets are one node, whatever their number. Of each bucket, the first
    node is tried with all others, then each with some, and at last all pairs whose components
    still differ. So a large group of near copies costs a few comparisons for each copy."""
    docs = numbered(docs if ROW in docs.columns else docs.select("doc_id", "text")).select(ROW, F.col("doc_id").cast("long"), "text")
    prints = stored(docs.mapInArrow(_fingerprints, _FINGERPRINT), "fingerprints")
    nodes = prints.where("node is not null").groupBy("node").agg(
        F.min(ROW).alias(ROW), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    tables = [F.xxhash64(F.lit(i * BANDS + j), F.col("bands")[i], F.col("bands")[BANDS + j])
              for i in range(BANDS) for j in range(BANDS)]
    keys = nodes.select("node", F.explode(F.array(*tables)).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")

    members = buckets.select("node").distinct().join(nodes.select("node", ROW), "node")
    sets = stored(docs.select(ROW, "text").join(members, ROW).select("node", "text")
                  .mapInArrow(_sets, "node long, shingles binary"), "shingles")
    stars = _confirmed(buckets.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), sets, similarity)
    labels = _merged(sets.select("node", F.col("node").alias("component")), stars)
    for reach in (TRIED_FIRST, None):
        apart = _still_apart(buckets, labels, nodes.select("node", "sketch"), reach, similarity)
        labels = _merged(labels, _confirmed(apart, sets, similarity))

    placed = prints.select("doc_id", "n_shingles", ROW, "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node", F.col(ROW)))
    # A text without words is alone: its row number is its component, told apart by the flag.
    placed = stored(placed.withColumn("alone", F.col("node").isNull()).drop("node"), "placed")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = placed.groupBy("alone", "component").agg(F.min(order).alias("kept"))
    return placed.join(first, ["alone", "component"]).select(
        "doc_id", "n_shingles", F.col("kept.doc_id").alias("component_id"),
        (F.col(ROW) == F.col(f"kept.{ROW}")).alias("kept"), ROW)


def without_near_duplicates(docs: DataFrame, similarity: int) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`."""
    docs = numbered(docs)
    return docs.join(near_duplicates(docs, similarity).where("kept").select(ROW), ROW, "left_semi").drop(ROW)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to, linked from 0.85."""
    found = near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"), 85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).drop(ROW)
