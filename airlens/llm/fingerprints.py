"""Near-duplicate documents by SimHash, found around anchor points.

A document's fingerprint has 64 bits, each the majority of its shingles' hashes. Close
fingerprints need not share any long run of bits, so equal keys alone don't bring them
together. Anchors do: the words of a covering code, of which every bit string has one within
``RADIUS`` bits. If two strings differ in at most ``SPREAD`` bits, the nearest anchor of one
lies within ``RADIUS + SPREAD`` of the other, so each is copied to all anchors at that
distance and meets the other there.

The bits are cut into five parts. Of up to four differing bits, some part has none while the
next part has at most one. Five tables, one for each such pair of parts, therefore find every
link: their keys hold the first part as it is and an anchor of the second."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import table
from airlens.operators.graph import components
from airlens.session import stored

SHINGLE_WORDS, SEED = 4, 42
#: Bits in which linked fingerprints differ at most.
NEAR = 4
#: Bits of the parts that a fingerprint is cut into.
PARTS = (13, 13, 13, 13, 12)
#: Bits in which the second part of a table's pair differs at most, and how far a bit string is
#: from its nearest anchor at most.
SPREAD, RADIUS = 1, 1
#: Fingerprints that one task compares with all others around an anchor.
BLOCK = 4000

_ENTRY = "key long, fingerprint long, home boolean"


def fingerprint(text: bytes) -> int:
    """Each bit is set if more than half of the shingles' hashes have it. A text of fewer words
    is one shingle; one without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    size = min(SHINGLE_WORDS, len(words))
    starts = np.r_[0, ends[: len(ends) - size] + 1].tolist()
    counts, n = np.zeros(64, np.int64), len(starts)
    spans = zip(starts, ends[size - 1 :].tolist(), strict=True)
    while some := list(itertools.islice(spans, 8192)):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in some], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in batch.column("text").cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])


def anchor_distances(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors among all strings of some bits, and which lie near each string.

    A string is an anchor if the positions of its set bits, taken from 1 and added without
    carry over the first seven bits, make zero: these are the words of the Hamming code, and no
    string of seven bits is further than one bit from one. Further bits are free. Returns each
    string's nearest anchor and a table of its anchors within ``RADIUS + SPREAD``, filled up
    with -1."""
    strings = np.arange(1 << bits)
    syndrome = np.zeros(len(strings), np.int64)
    for k in range(7):
        syndrome ^= np.where(strings >> k & 1, k + 1, 0)
    home = np.where(syndrome > 0, strings ^ (1 << np.maximum(syndrome - 1, 0)), strings)
    flips = [sum(1 << k for k in some) for size in range(RADIUS + SPREAD + 1) for some in itertools.combinations(range(bits), size)]
    near = strings[:, None] ^ np.array(flips)
    near = np.where(syndrome[near] == 0, near, -1)
    near = -np.sort(-near, axis=1)
    return home, near[:, : int((near >= 0).sum(1).max())]


_ANCHORS = {bits: anchor_distances(bits) for bits in set(PARTS)}


def entries(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each table: keys, the fingerprints copied there, and whether the key is their home."""
    places = np.cumsum([0, *PARTS[:-1]])
    part = [(fingerprints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in zip(places, PARTS, strict=True)]
    for first in range(len(PARTS)):
        second = (first + 1) % len(PARTS)
        home, near = (x[part[second]] for x in _ANCHORS[PARTS[second]])
        row, column = np.nonzero(near >= 0)
        exact = (first << 13 | part[first]) << 13
        yield (np.r_[exact | home, exact[row] | near[row, column]], np.r_[fingerprints, fingerprints[row]],
               np.r_[np.ones(len(home), bool), np.zeros(len(row), bool)])


def _entries(batches: Iterator[pa.RecordBatch], homes_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, prints, home in entries(batch.column("fingerprint").to_numpy().view(np.uint64)):
            keys, prints, home = (x[home] if homes_only else x for x in (keys, prints, home))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints.view(np.int64)), pa.array(home)], names=["key", "fingerprint", "home"])


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked to, after some more links."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between close fingerprints that meet at an anchor, enough to connect them all. The
    rows come sorted by anchor, those at home first; the last anchor waits for the next batch."""
    anchor = lambda batch, row: (batch.column("key")[row], batch.column("block")[row])
    waiting: list[pa.RecordBatch] = []
    for batch in itertools.chain((x for x in batches if len(x)), [None]):
        waiting += [batch] if batch else []
        if not waiting or batch and anchor(batch, -1) == anchor(waiting[0], 0):
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        key, block = (rows.column(x).to_numpy() for x in ("key", "block"))
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1]), True])
        done = len(rows) if batch is None else int(new[-2])
        waiting = rows.slice(done).to_batches()
        home = rows.column("home").to_numpy(zero_copy_only=False)[:done]
        prints = rows.column("fingerprint").to_numpy()[:done].view(np.uint64)
        end, root = np.repeat(new[1:], np.diff(new))[:done], np.arange(done)
        at, step = np.flatnonzero(home), 1
        while len(at := at[at + step < end[at]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= NEAR]
            near = near[root[near] != root[near + step]]
            root = _roots(root, near, near + step) if len(near) else root
            step += 1
        linked = np.flatnonzero(prints != prints[root])
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[x].view(np.int64)) for x in (root[linked], linked)], names=["a", "b"])


def links(fingerprints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprints`` with a near one.

    An anchor with many fingerprints at home is dealt in blocks: each block of those at home is
    compared with all that were copied there, so no pair is left out."""
    everything = fingerprints.mapInArrow(lambda x: _entries(x, False), _ENTRY)
    crowded = stored(fingerprints.mapInArrow(lambda x: _entries(x, True), _ENTRY).groupBy("key").agg(F.count("*").alias("members"))
                     .where(F.col("members") > block), "crowded")
    dealt = everything.withColumn("block", F.lit(0))
    if crowded.take(1):
        blocks = F.coalesce(F.ceil(F.col("members") / block), F.lit(1)).cast("int")
        own = F.array(F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
        dealt = everything.join(crowded, "key", "left").withColumn(
            "block", F.explode(F.when(F.col("home"), own).otherwise(F.sequence(F.lit(0), blocks - 1)))).drop("members")
    return (dealt.repartition("key", "block").sortWithinPartitions("key", "block", F.desc("home"), "fingerprint")
            .mapInArrow(_around_anchors, "a long, b long").distinct())


def with_fingerprints(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text, ...)``.

    Documents are linked if their fingerprints differ in at most ``NEAR`` bits; component_id is
    the smallest doc_id that links lead to. Equal fingerprints are one node, whatever their
    number. Null and empty texts have the fingerprint zero and are linked like any others. Null
    doc_ids come last: a component that has no other has a null id."""
    prints = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "nodes")
    named = components(links(nodes.select("fingerprint"), block)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(named, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    nodes = stored(nodes, "nodes")
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    # Few fingerprints belong to many documents, so the join is on these, not on the components.
    found = nodes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the component of near copies it belongs to."""
    found = with_fingerprints(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
