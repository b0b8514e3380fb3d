"""Benchmark texts that occur word for word in documents, found by suffix arrays.

Each shard of documents gets a sorted array of its suffixes, and every suffix of the
benchmark texts is looked up there by binary search. Documents stay where they are: no
text is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.llm.tables import table
from airlens.llm.words import LETTERS, pieces, text_bytes, words

#: Consecutive words that make a match; a shorter benchmark text matches as a whole.
WINDOW = 13
#: A document is contaminated if one in so many of its words, or more, lies in matches.
SHARE = 20
#: Bytes of a shard, and of benchmark texts that are looked up at once.
SHARD_BYTES, TEST_BYTES = 1 << 23, 1 << 24

FOUND = "__contamination"
_FOUND_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType()))])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])


def _suffixes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first words of each suffix as text, which sorts like the word codes."""
    windows = np.lib.stride_tricks.sliding_window_view(np.r_[codes, np.zeros(WINDOW, np.uint32)], WINDOW)
    return np.ascontiguousarray(windows[starts].astype(">u4")).view(f"S{4 * WINDOW}").ravel()


class TestTexts:
    """Every distinct window of the benchmark texts, with the ids of the texts that have it."""

    __test__ = False

    def __init__(self, rows: pa.Table) -> None:
        data, offsets = text_bytes(rows.column("text"))
        found = words(data, offsets, LETTERS)
        ids = rows.column("item_id").cast(pa.string()).to_pylist()
        self.words = np.unique(found.hashes)
        codes = np.searchsorted(self.words, found.hashes).astype(np.uint32) + 1
        windows: dict[bytes, set[str]] = {}
        for item, start, end in zip(ids, found.bounds[:-1], found.bounds[1:], strict=True):
            own = codes[start:end].astype(">u4").tobytes()
            for at in range(max(1, end - start - WINDOW + 1) if end > start else 0):
                windows.setdefault(own[4 * at : 4 * (at + WINDOW)], set()).update([item] if item is not None else [])
        self.items = [sorted(x) for x in windows.values()]
        self.lengths = np.array([len(x) // 4 for x in windows], np.int64)
        self.low = np.array(list(windows), f"S{4 * WINDOW}")
        self.high = np.array([x.ljust(4 * WINDOW, b"\xff") for x in windows], f"S{4 * WINDOW}")

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the words of a shard's documents windows occur, and which ones.

        A word that no benchmark text has ends every match, so only the stretches between
        such words that can hold a window enter the suffix array."""
        if not len(self.low) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        # Each document ends with a code that no word has.
        codes = np.insert(np.where(self.words[at] == hashes, at + 1, 0).astype(np.uint32), bounds[1:], 0)
        ends = np.flatnonzero(np.r_[codes, 0] == 0)
        left = np.repeat(ends, np.diff(np.r_[-1, ends]))[: len(codes)] - np.arange(len(codes))
        starts = np.flatnonzero(left >= self.lengths.min())
        keys = _suffixes(codes, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = last - first
        which = np.repeat(np.arange(len(counts)), counts)
        places = starts[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        return places - np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), places), which


def _merged(covered: np.ndarray) -> np.ndarray:
    """The runs of true values as pairs of start and end."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8))).reshape(-1, 2)


def _documents(texts: pa.Array, tests: TestTexts) -> Iterator[tuple[int, list[list[int]], list[str]]]:
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets, SHARD_BYTES):
        parts = [words(data[offsets[a + first] : offsets[b + first]], offsets[a + first : b + first + 1] - offsets[a + first], LETTERS)
                 for a, b in pieces(offsets[first : last + 1])]
        hashes = np.concatenate([x.hashes for x in parts])
        bounds = np.r_[0, np.cumsum(np.concatenate([np.diff(x.bounds) for x in parts]))]
        places, which = tests.search(hashes, bounds)
        order = np.argsort(places, kind="stable")
        places, which = places[order], which[order]
        cut = np.searchsorted(places, bounds)
        for d in range(last - first):
            n, own = int(bounds[d + 1] - bounds[d]), slice(cut[d], cut[d + 1])
            if cut[d] == cut[d + 1]:
                yield n, [], []
                continue
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, places[own] - bounds[d], 1)
            np.add.at(change, places[own] - bounds[d] + tests.lengths[which[own]], -1)
            items = {x for w in np.unique(which[own]) for x in tests.items[w]}
            yield n, _merged(np.cumsum(change[:-1]) > 0).tolist(), sorted(items)


def _joined(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(a + b):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def with_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``__contamination``: the number of words, the spans of words
    that lie in matches, and the ids of the benchmark texts that match, sorted as text.

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z count as
    a-z. Null and empty texts have no words, and match nothing on either side. A benchmark
    text without an id makes matches but is not listed. Benchmark texts of any total size
    are looked up in turns of about ``TEST_BYTES``, which is what a worker holds."""
    texts = benchmark.select("item_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // TEST_BYTES + 1
    columns = docs.columns
    for turn in range(turns):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        tests = docs.sparkSession.sparkContext.broadcast(part.toArrow())

        def search(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            ready = TestTexts(tests.value)
            for batch in batches:
                found = list(_documents(batch.column("text"), ready))
                if FOUND in batch.schema.names:
                    found = [(n, _joined(spans, x["spans"]), sorted({*items, *x["items"]}))
                             for (n, spans, items), x in zip(found, batch.column(FOUND).to_pylist(), strict=True)]
                rows = pa.array([{"n_words": n, "spans": spans, "items": items} for n, spans, items in found], _FOUND_ARROW)
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in columns), rows], names=[*columns, FOUND])

        schema = T.StructType([*docs.select(columns).schema.fields, T.StructField(FOUND, _FOUND_TYPE)])
        docs = docs.mapInArrow(search, schema)
    return docs


def matched_words() -> Column:
    return F.aggregate(f"{FOUND}.spans", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])


def contaminated() -> Column:
    return (matched_words() > 0) & (SHARE * matched_words() >= F.col(f"{FOUND}.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those of which benchmark texts make up a twentieth or more."""
    return with_matches(docs, benchmark).where(~contaminated()).drop(FOUND)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it the benchmark texts cover, and which ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_matches(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id", F.col(f"{FOUND}.n_words").alias("n_words"), matched_words().alias("n_hit"),
        F.size(f"{FOUND}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{FOUND}.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
