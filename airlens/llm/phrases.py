"""Phrases of a language: words that stand together more often than they need to.

Texts are dealt into shards, and each shard gets an index of its words: for every place, in the
order of what follows there, the word before it. A phrase is an interval of that order, and
putting a word before it gives another interval. So all phrases and their counts come from a few
passes over the index, and the shards' counts are added up.

Most sequences of words are rare. Tables of fixed size first add up how often those of each
length occur, several to a place; only phrases that lie in frequent places with all their parts
are spelled out and counted exactly."""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.tables import table, union
from airlens.llm.words import LOWER, mix, prefix_hashes, range_hashes, text_bytes, word_ranges
from airlens.session import stored

#: Words of a phrase at most.
WORDS = 3
#: Times that a phrase occurs at least.
LEAST = 10
#: A phrase is dropped if a longer one around it has this share of its occurrences, in hundredths.
COVERED = 50
#: Phrases listed of each language.
LISTED = 2000
UNKNOWN = "und"
#: Bytes of text in a shard, about.
SHARD = 4 << 20
#: Places of each table, in rows of ``ROW_PLACES``.
PLACES, ROW_PLACES = 1 << 26, 1 << 16

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False


class Index(NamedTuple):
    """The word index of a shard. Word 0 stands between the pieces of texts."""

    words: pa.Array  #: as bytes, by number from 1
    before: np.ndarray  #: the word before each place, in the order of what follows there


def build_index(texts: pa.Array) -> Index | None:
    """The index of some texts, or None if they have no words."""
    data, offsets = text_bytes(texts)
    starts, ends = word_ranges(data, offsets, _WORD)
    if not len(starts):
        return None
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    # The words without what stands between them.
    inside = LOWER[data[_WORD[data]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(letters), pa.py_buffer(inside)]).dictionary_encode()
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data], dtype=np.int32)])[starts] + np.searchsorted(offsets, starts, "right")
    new = np.flatnonzero(np.r_[True, breaks[1:] != breaks[:-1]])
    sequence = np.insert(words.indices.to_numpy().astype(np.int64) + 1, new, 0)
    width, following = len(words.dictionary).bit_length(), [np.roll(sequence, -k) for k in range(WORDS)]
    # Places that have the same words after them may come in any order.
    if WORDS * width < 64:
        order = np.argsort(functools.reduce(lambda key, x: key << width | x, following))
    else:
        order = np.lexsort(following[::-1])
    return Index(words.dictionary, np.roll(sequence, 1)[order].astype(np.int32))


def phrase_intervals(before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(words, counts)`` of all phrases of one word, then two and so on; ``words`` has a row
    for each.

    A phrase is an interval of places that begin with it. Each step puts the word before every
    place in front of the phrase there. Sorted by that word alone, the places keep their order
    otherwise, so the longer phrases are intervals again."""
    order = np.sort(before.astype(np.int64) << 32 | np.arange(len(before))) & 0xFFFFFFFF
    first = before[order]
    words, whole, interval = np.zeros((1, 0), np.int32), np.ones(1, bool), np.zeros(len(before), np.int64)
    for _ in range(WORDS):
        rest = interval[order]
        new = np.r_[True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])]
        begins, interval = np.flatnonzero(new), np.cumsum(new) - 1
        words = np.column_stack([first[begins], words[rest[begins]]])
        whole = (first[begins] > 0) & whole[rest[begins]]
        yield words[whole], np.diff(np.r_[begins, len(first)])[whole]


def _places(index: Index, words: np.ndarray, language: str) -> np.ndarray:
    """Where each phrase lies in the table of its length."""
    data, offsets = text_bytes(index.words)
    hashes = np.r_[np.uint64(0), range_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])]
    found = np.full(len(words), zlib.crc32(language.encode()), np.uint64)
    for column in words.T:
        found = mix(found + hashes[column])
    return (found % np.uint64(PLACES)).astype(np.int64)


def _possible(index: Index, language: str, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases of each length that may be frequent: all their parts lie in frequent places,
    and so do they where there is a table of their length. Every index gives the same answer for
    a phrase, so the counts of all indexes add up to its whole count."""
    for size, (words, counts) in enumerate(phrase_intervals(index.before), 1):
        for length, bits in enumerate(tables[:size], 1):
            for k in range(size - length + 1):
                places = _places(index, words[:, k : k + length], language)
                kept = (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
                words, counts = words[kept], counts[kept]
        yield words, counts


def _joined(texts: pa.Array) -> bytes:
    """All texts, each with a line end, which no phrase has."""
    data, offsets = text_bytes(texts)
    return np.insert(data, offsets[1:], ord("\n")).tobytes()


def _parted(joined: pa.Buffer) -> pa.Array:
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == ord("\n"))
    offsets = np.concatenate([[0], ends - np.arange(len(ends))])
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != ord("\n")])])


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An index for each language of every shard."""
    waiting: list[pa.RecordBatch] = []

    def flush() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        for language in rows.column("lang").unique().to_pylist():
            index = build_index(rows.column("text").filter(pc.equal(rows.column("lang"), language)))
            if index:
                yield pa.RecordBatch.from_pydict({"lang": [language], "words": [_joined(index.words)], "before": [index.before.tobytes()]})

    for batch in batches:
        for at in range(0, len(batch), 500):
            waiting.append(batch.slice(at, 500))
            if sum(x.nbytes for x in waiting) >= SHARD:
                yield from flush()
                waiting.clear()
    if waiting:
        yield from flush()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Index]]:
    for batch in batches:
        for language, words, before in zip(batch.column("lang").to_pylist(), batch.column("words"), batch.column("before"), strict=True):
            yield language, Index(_parted(words.as_buffer()), np.frombuffer(before.as_buffer(), np.int32))


def _hits(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each index hits the places of the next table, a row of places at a time."""
    for language, index in _read(batches):
        words, counts = next(itertools.islice(_possible(index, language, tables), len(tables), None))
        if not len(words):
            continue
        places = _places(index, words, language)
        order = np.argsort(places)
        places, counts = places[order], np.minimum(counts[order], LEAST).astype(np.uint8)
        rows, begins = np.unique(places // ROW_PLACES, return_index=True)
        ends = [*begins[1:].tolist(), len(places)]
        at = (places % ROW_PLACES).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int32)), *(pa.array([x[a:b].tobytes() for a, b in zip(begins.tolist(), ends, strict=True)], pa.binary()) for x in (at, counts))],
            names=["row", "at", "counts"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bit for each place of a row: whether its phrases occur often enough together. The rows
    come sorted."""
    row, total = None, np.zeros(ROW_PLACES, np.int64)
    packed = lambda: pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "bits": [np.packbits(total >= LEAST).tobytes()]})
    for batch in batches:
        for new, at, counts in zip(batch.column("row").to_pylist(), batch.column("at"), batch.column("counts"), strict=True):
            if new != row:
                if row is not None:
                    yield packed()
                row, total = new, np.zeros(ROW_PLACES, np.int64)
            np.add.at(total, np.frombuffer(at.as_buffer(), np.uint16), np.frombuffer(counts.as_buffer(), np.uint8))
    if row is not None:
        yield packed()


def frequent_places(indexes: DataFrame) -> list[np.ndarray]:
    """For single words, then phrases of two words and so on, the bits of all places: 8 MB for
    each length, however large the corpus is."""
    tables: list[np.ndarray] = []
    for _ in range(WORDS):
        known = indexes.sparkSession.sparkContext.broadcast(tables)
        rows = (indexes.mapInArrow(lambda x, known=known: _hits(x, known.value), "row int, at binary, counts binary")
                .repartition("row").sortWithinPartitions("row").mapInArrow(_frequent, "row int, bits binary").collect())
        bits = np.zeros((PLACES // ROW_PLACES, ROW_PLACES // 8), np.uint8)
        for row, found in rows:
            bits[row] = np.frombuffer(found, np.uint8)
        tables = [*tables, bits.ravel()]
    return tables


def _spelled(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray], groups: int) -> Iterator[pa.RecordBatch]:
    """The words and phrases of each index that may be frequent, by groups. An empty phrase stands
    for all words."""
    for language, index in _read(batches):
        total = np.int64(np.count_nonzero(index.before))
        yield pa.RecordBatch.from_pydict({"lang": [language], "group": pa.array([groups], pa.int32()), "phrases": [b"\n"], "counts": [total.tobytes()]})
        for words, counts in _possible(index, language, tables):
            if not len(words):
                continue
            group = _places(index, words, language) % groups
            order = np.argsort(group)
            words, counts, group = words[order], counts[order], group[order]
            begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(words)], strict=True))
            phrases = pc.binary_join_element_wise(*(index.words.take(pa.array(x - 1)) for x in words.T), pa.scalar(b" ", pa.large_binary()))
            ends, joined = text_bytes(phrases)[1] + np.arange(len(words) + 1), _joined(phrases)
            yield pa.RecordBatch.from_pydict({
                "lang": [language] * len(spans), "group": pa.array(group[begins].astype(np.int32)), "phrases": [joined[ends[a] : ends[b]] for a, b in spans],
                "counts": [counts[a:b].tobytes() for a, b in spans]})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of each group, and the number of all words. The rows come sorted."""
    rows = (x for batch in batches for x in zip(batch.column("lang").to_pylist(), batch.column("group").to_pylist(), batch.column("phrases"), batch.column("counts"), strict=True))
    for (language, _), own in itertools.groupby(rows, lambda x: x[:2]):
        parts = [(_parted(x.as_buffer()), np.frombuffer(n.as_buffer(), np.int64)) for _, _, x, n in own]
        phrases = pa.concat_arrays([x for x, _ in parts]).dictionary_encode()
        counts = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(counts, phrases.indices.to_numpy(), np.concatenate([n for _, n in parts]))
        found = phrases.dictionary.cast(pa.binary()).cast(pa.string())
        size = np.where(pc.binary_length(found).to_numpy() > 0, pc.count_substring(found, " ").to_numpy() + 1, 0)
        kept = pa.array((counts >= LEAST) | (size == 0))
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), found, pa.array(size.astype(np.int32)), pa.array(counts)],
                                         names=["lang", "phrase", "words", "count"]).filter(kept)


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, words, count)``: how often every phrase of up to ``WORDS`` words occurs
    in ``docs (text, lang, ...)``, if it does ``LEAST`` times. An empty phrase has the number of
    all words.

    Phrases travel in groups, packed, and there are more groups the more shards there are, so
    that none outgrows a task."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    indexes = stored(texts.mapInArrow(_indexes, "lang string, words binary, before binary"), "word-indexes")
    tables, groups = docs.sparkSession.sparkContext.broadcast(frequent_places(indexes)), min(PLACES, 64 + indexes.count() // 8)
    packed = indexes.mapInArrow(lambda x: _spelled(x, tables.value, groups), "lang string, group int, phrases binary, counts binary")
    return (packed.repartition("lang", "group").sortWithinPartitions("lang", "group")
            .mapInArrow(_summed, "lang string, phrase string, words int, count long"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a² / (left * right), rounded down, in whole numbers of up to 38 digits."""
    wide = lambda x: x.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(a) * wide(a), wide(left) * wide(right))


def phrases(docs: DataFrame, listed: int = LISTED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that stand
    together most, at most ``listed`` of them.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often the parts before and after its
    weakest cut do, ``n`` how many words the language has. Phrases never span punctuation or
    lines. A null language is ``und``; null and empty texts have no words."""
    counts = stored(phrase_counts(docs), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    found = counts.where("words > 1").withColumnRenamed("count", "a").withColumn("word", F.split("phrase", " ", -1))
    part = lambda begin, size: F.array_join(F.slice("word", begin, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = found.select("lang", "phrase", "a", "word", "words", cut).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "a", "l", "r")).alias("x"))
              .select("lang", "phrase", "x.a", "x.l", "x.r", "x.score"))
    inner = [found.where(F.col("words") > size).select("lang", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda i: part(i, size))).alias("phrase"), F.col("a").alias("longer")) for size in range(2, WORDS)]
    longer = union(inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language of the documents."""
    return phrases(table(spark, data_dir, "documents"))
