"""Removes passages that occur more than once in a corpus, byte for byte.

Sorting all suffixes of a corpus side by side would need the corpus in one place. Instead,
anchors bring together what can be equal: each passage of ``PASSAGE`` bytes holds an
anchor, chosen by content alone, so equal passages hold the same one at the same distance
from their start. What surrounds an anchor is a segment. The segments of one anchor, set
side by side, form a collection whose suffixes are sorted column by column, each round
inserting one symbol of every segment and updating the common prefixes of neighbours."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import ROW, numbered, table
from airlens.llm.words import mix, pieces, prefix_hashes, range_hashes, text_bytes
from airlens.session import stored

#: Bytes that a repeated passage has at least.
PASSAGE = 400
#: Bytes that make an anchor.
ANCHOR = 64
#: Bytes before an anchor at which a passage with it can start.
REACH = PASSAGE - ANCHOR
#: Distinct segments of one anchor that one task sorts. More are first told apart by longer anchors.
GROUP = 20_000

#: A byte that UTF-8 never has fills up segments at the ends of documents.
_OUTSIDE = 0xFF
_ANCHORS = f"{ROW} long, at long, anchor long, segment long, back int, ahead int"


def anchors(data: np.ndarray, offsets: np.ndarray, prefix: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Where the anchors of some documents start: in every passage, the string with the
    smallest hash, the first of equals."""
    n, width = len(data) - ANCHOR + 1, REACH + 1
    inside = np.ones(max(0, len(data) - PASSAGE + 1), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - PASSAGE + 1) : end] = False
    if not inside.any():
        return np.zeros(0, np.int64)
    at = np.arange(n)
    ranks = range_hashes(prefix, at, at + ANCHOR) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    ranks = np.r_[ranks, np.full(-n % width, ~np.uint64(0))].reshape(-1, width)
    ahead = np.minimum.accumulate(ranks[:, ::-1], 1)[:, ::-1].ravel()
    back = np.minimum.accumulate(ranks, 1).ravel()
    least = np.minimum(ahead[: len(inside)], back[width - 1 : width - 1 + len(inside)])[inside]
    return (least[np.r_[True, least[1:] != least[:-1]]] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        rows = batch.column(ROW).to_numpy()
        for first, last in pieces(offsets):
            part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            prefix = prefix_hashes(part)
            at = anchors(part, bounds, prefix)
            doc = np.searchsorted(bounds, at, "right") - 1
            start, end = np.maximum(bounds[doc], at - REACH), np.minimum(bounds[doc + 1], at + PASSAGE)
            segment = mix(range_hashes(prefix, start, end) + (at - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[first + doc]), pa.array(at - bounds[doc]),
                 pa.array(range_hashes(prefix, at, at + ANCHOR).astype(np.int64)), pa.array(segment.astype(np.int64)),
                 pa.array((at - start).astype(np.int32)), pa.array((end - at).astype(np.int32))],
                names=[ROW, "at", "anchor", "segment", "back", "ahead"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
            text = text.as_py().encode()
            for at in range(0, len(wanted), 1000):
                part = wanted[at : at + 1000]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x[k] for x in part], kind) for k, kind in
                       (("anchor", pa.int64()), ("segment", pa.int64()), ("back", pa.int32()))),
                     pa.array([text[x["at"] - x["back"] : x["at"] + x["ahead"]] for x in part], pa.binary())],
                    names=["anchor", "segment", "back", "bytes"])


def sorted_columns(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorts the suffixes of many strings at once, from the last column to the first.

    ``symbols`` has a row for each column. Each round puts one more symbol before every
    string's suffix: within each symbol, the suffixes keep their order. Gives the column,
    the strings in the order of their suffixes, and the column up to which each suffix
    equals the one before it."""
    columns, n = symbols.shape
    order, equal = np.arange(n), np.full(n + 1, columns, np.int32)
    equal[0] = equal[n] = 0
    for column in range(columns - 1, -1, -1):
        inserted = symbols[column][order]
        moved = np.argsort(inserted, kind="stable")
        order, inserted = order[moved], inserted[moved]
        # Neighbours now were apart before: they share what all between them share.
        shared = np.minimum.reduceat(equal, moved + 1)
        equal[1:n] = np.where(inserted[1:] == inserted[:-1], shared[:-1], column)
        yield column, order, equal


def repeated_starts(segments: list[bytes], back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each segment, the first and last column at which a passage starts that another
    segment has at the same column; -1 where there is none."""
    rows = np.full((len(segments), REACH + PASSAGE), _OUTSIDE, np.uint8)
    for row, segment, before in zip(rows, segments, back, strict=True):
        row[REACH - before : REACH - before + len(segment)] = np.frombuffer(segment, np.uint8)
    begin = REACH - back
    end = begin + np.array([len(x) for x in segments])
    first, last = np.full(len(segments), -1), np.full(len(segments), -1)
    for column, order, equal in sorted_columns(np.ascontiguousarray(rows.T)):
        if column > REACH:
            continue
        found = order[np.maximum(equal[:-1], equal[1:]) >= column + PASSAGE]
        found = found[(begin[found] <= column) & (end[found] >= column + PASSAGE)]
        last[found] = np.maximum(last[found], column)
        first[found] = column
    return first, last


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is repeated of each segment. The rows come sorted by anchor, and each call
    takes whole anchors."""
    waiting: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        waiting += [batch] if batch is not None else []
        if not waiting or batch is not None and sum(map(len, waiting)) < GROUP:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        anchor = rows.column("anchor").to_numpy()
        done = len(rows) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
        waiting = rows.slice(done).to_batches()
        rows = rows.slice(0, done)
        if not done:
            continue
        first, last = repeated_starts(rows.column("bytes").to_pylist(), rows.column("back").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [rows.column("anchor").combine_chunks(), rows.column("segment").combine_chunks(),
             pa.array((first - REACH).astype(np.int32)), pa.array((last - REACH + PASSAGE).astype(np.int32))],
            names=["anchor", "segment", "start", "end"]).filter(pa.array(first >= 0))


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each wanted segment as two: of the passages that start in the first and in the second
    half of its columns. What the passages of a half have in common is its new anchor."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in pieces(offsets):
            prefix = prefix_hashes(data[offsets[first] : offsets[last]])
            for row, wanted, begin, stop in zip(
                batch.column(ROW)[first:last].to_numpy(), batch.column("wanted")[first:last].to_pylist(),
                offsets[first:last] - offsets[first], offsets[first + 1 : last + 1] - offsets[first], strict=True):
                at, low, high = (np.array([x[k] for x in wanted], np.int64) for k in ("at", "low", "high"))
                middle = (low + high) // 2
                parent, at = np.r_[low, low], np.r_[at, at]
                low, high = np.r_[low, middle + 1], np.r_[middle, high]
                column = begin + at - REACH
                start, end = np.maximum(begin, column + low), np.minimum(stop, column + high + PASSAGE)
                some = (end - start >= PASSAGE) & (low <= high)
                parent, at, low, high, column, start, end = (x[some] for x in (parent, at, low, high, column, start, end))
                anchor = mix(range_hashes(prefix, column + high, column + low + PASSAGE) + low.astype(np.uint64))
                back = begin + at - start
                segment = mix(range_hashes(prefix, start, end) + back.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row)), pa.array(at), pa.array(anchor.astype(np.int64)), pa.array(segment.astype(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (back, end - begin - at, low, high, parent))],
                    names=[ROW, "at", "anchor", "segment", "back", "ahead", "low", "high", "parent"])


def _repeated(docs: DataFrame, found: DataFrame, group: int) -> DataFrame:
    """``(row, at, parent, start, end)``: what is repeated around the anchors ``found``,
    relative to each."""
    segments = stored(found.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct(ROW, "at", "back", "ahead", "low", "high")).alias("one"))
        .where(f"one.back + one.ahead >= {PASSAGE}"), "segments")
    covered = segments.where("copies > 1").select(
        "anchor", "segment", (-F.col("one.back")).alias("start"), F.col("one.ahead").alias("end"))
    several = segments.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")
    wanted = stored(segments.join(several, "anchor").select("one.*", "anchor", "segment", (F.col("segments") > group).alias("many")), "wanted")
    few, many = wanted.where("not many"), wanted.where("many")
    with_text = lambda part: docs.select(ROW, "text").join(
        part.groupBy(ROW).agg(F.collect_list(F.struct("anchor", "segment", "at", "back", "ahead", "low", "high")).alias("wanted")), ROW)
    covered = covered.unionByName(
        with_text(few).select("text", "wanted").mapInArrow(_segments, "anchor long, segment long, back int, bytes binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_covered, "anchor long, segment long, start int, end int"))
    if many.take(1):
        halves = stored(with_text(many).mapInArrow(_halves, f"{_ANCHORS}, low int, high int, parent int"), "halves")
        below = _repeated(docs, halves, group).withColumnRenamed("parent", "low")
        covered = covered.unionByName(
            many.join(below, [ROW, "at", "low"]).select("anchor", "segment", "start", "end").distinct())
    return (found.select("anchor", "segment", ROW, "at", "parent").join(stored(covered, "covered"), ["anchor", "segment"])
            .drop("anchor", "segment"))


def repeated_spans(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``(row, spans)``: for each row of numbered ``docs`` with repeated passages, the
    byte ranges they cover, unmerged.

    Equal segments are one from the start, however many copies there are. If an anchor has
    more than ``group`` distinct segments, their columns are halved until no more have all
    bytes in common that the passages of a half share."""
    found = stored(docs.select(ROW, "text").mapInArrow(_anchors, _ANCHORS), "anchors").withColumns(
        {"low": F.lit(0), "high": F.lit(REACH), "parent": F.lit(0)})
    return _repeated(docs, found, group).groupBy(ROW).agg(F.collect_list(F.struct(
        (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The spans in order, with those joined that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((x["start"], x["end"]) for x in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, spans = (text.as_py() or "").encode(), merged(spans.as_py())
            edges = [0, *itertools.chain(*spans), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append({"n_bytes": len(text), "spans": [{"start": a, "end": b} for a, b in spans], "kept": kept,
                        "kept_sha256": hashlib.sha256(kept).hexdigest()})
        kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                          ("kept", pa.binary()), ("kept_sha256", pa.string())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *pa.array(out, kind).flatten()],
                                         names=["doc_id", *(x.name for x in kind)])


def without_repeats(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Every document without the bytes that repeated passages cover.

    A passage counts as repeated if its bytes start anywhere else too, in the same document
    or another; passages never span documents, and all are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed byte ranges), ``kept`` (the
    bytes left; a range may cut a character) and their ``kept_sha256``. A null text counts
    as empty. Repeated rows are copies like any others."""
    docs = numbered(docs.select("doc_id", "text"))
    return docs.join(repeated_spans(docs, group), ROW, "left").select("doc_id", "text", "spans").mapInArrow(
        _rest, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeated passages cover, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
