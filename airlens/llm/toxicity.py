"""Scores documents for toxicity with a recurrent network over words and their characters.

Each word has three inputs: how much more often the word itself, and the character strings
it consists of, stand in toxic documents than in others. The network reads all overlapping
windows of a text in both directions; a document's score follows from its most toxic
windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.llm import gru
from airlens.llm.tables import table
from airlens.llm.words import LETTERS, LOWER, mix, pieces, prefix_hashes, range_hashes, text_bytes, word_ranges

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 8000
#: Words of a window, and between the starts of two.
WINDOW, STEP = 48, 32
#: So many windows, the most toxic ones, decide on a document of any length.
DECIDE = 3
HIDDEN, TRAINING_STEPS, FOLDS = 8, 500, 5
#: Windows of each training document that the network learns from.
WINDOWS_LEARNT = 8
#: Score from which a document counts as toxic.
TOXIC = 0.3
#: Entries of the table of words and character strings, and rows that a rare one counts as.
TABLE, PRIOR = 1 << 19, 2.0
#: Bytes of the strings that a word starts with, and of those within it.
STARTS, WITHIN = (3, 4, 5, 6, 7, 8, 10), 5
#: Bytes from which a run of letters is cut into several words, as in scripts without spaces.
LONGEST = 24
INPUTS = 3


def cut_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of runs of letters: where each starts and ends, and how far its strings reach.
    Those that start in one piece of a long run may end in the next, so none is lost at a cut."""
    parts = -(-(ends - starts) // LONGEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, run_end = np.repeat(starts, parts) + LONGEST * nth, np.repeat(ends, parts)
    end = np.minimum(start + LONGEST, run_end)
    return start, end, np.minimum(end + WITHIN - 1, run_end)


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some documents at a time: for each distinct word the table entries of the word,
    then of its strings (-1 where it is too short), which word each one is, and the bounds of
    the documents."""
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets):
        part, bounds = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, ends, reach = cut_runs(*word_ranges(part, bounds, LETTERS))
        prefix = prefix_hashes(part)
        _, example, which = np.unique(range_hashes(prefix, starts, reach) + (reach - ends).astype(np.uint64), return_index=True, return_inverse=True)
        start, end, reach = starts[example], ends[example], reach[example]
        # Where each string starts in the word, its bytes (0 for the whole word), and its kind.
        strings = [(0, 0, 0), *((0, n, k) for k, n in enumerate(STARTS, 1)), *((k, WITHIN, len(STARTS) + 1) for k in range(1, LONGEST))]
        entries = np.full((len(start), len(strings)), -1, np.int32)
        for column, (skip, n, kind) in enumerate(strings):
            rows = np.flatnonzero((start + skip < end) & (start + skip + n <= reach))
            a = start[rows] + skip
            hashes = mix(range_hashes(prefix, a, a + n if n else end[rows]) + np.uint64(kind))
            entries[rows, column] = (hashes % np.uint64(TABLE)).astype(np.int64)
        yield entries, which, np.searchsorted(starts, bounds)


def word_inputs(entries: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Of the word, the most telling and the average string."""
    found = np.where(entries[:, 1:] >= 0, evidence[entries[:, 1:]], np.nan)
    none = np.isnan(found).all(1)
    found[none] = 0
    return np.stack([evidence[entries[:, 0]], np.nanmax(found, 1), np.nanmean(found, 1)], 1).astype(np.float32)


def windows(n_words: int) -> np.ndarray:
    """Where the overlapping windows of a text start; the last one reaches its end."""
    return np.arange(0, max(1, n_words - WINDOW + STEP), STEP)


def _cut(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = starts[:, None] + np.arange(WINDOW)
    mask = at < ends[:, None]
    return inputs[np.where(mask, at, 0)] * mask[:, :, None], mask.astype(np.float32)


def pooled(logits: np.ndarray) -> tuple[float, float]:
    """The mean of the most toxic windows of a document, and the logarithm of how many it has:
    among more windows, the highest are higher by chance."""
    n = min(DECIDE, len(logits))
    return float(np.partition(logits, -n)[-n:].mean()), float(np.log(len(logits)))


def _evidence(toxic: np.ndarray, all_: np.ndarray, rate: float) -> np.ndarray:
    share = (toxic + PRIOR * rate) / (all_ + PRIOR)
    return (np.log(share / (1 - share)) - np.log(rate / (1 - rate))).astype(np.float32)


def _fold_inputs(texts: pa.Array, fold: np.ndarray, evidence: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some documents at a time, the inputs of their words by the evidence of each
    document's fold, and the bounds of the documents."""
    done = 0
    for entries, which, bounds in word_features(texts):
        own = np.repeat(fold[done : done + len(bounds) - 1], np.diff(bounds))
        inputs = np.zeros((len(which), INPUTS), np.float32)
        for f in np.unique(own):
            inputs[own == f] = word_inputs(entries, evidence[f])[which[own == f]]
        yield inputs, bounds
        done += len(bounds) - 1


class Model:
    """Learns from texts and labels. Of each document, the inputs for training come from the
    other folds, as they would for a new one. The texts are read anew for each step, so that
    memory holds the inputs of a few documents at a time."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> None:
        self.rate = float((toxic.sum() + 0.5) / (len(toxic) + 1))
        self.weights = None
        if not 0 < toxic.sum() < len(toxic):
            return
        fold = np.random.default_rng(seed).permutation(len(toxic)) % FOLDS
        counts, d = np.zeros((FOLDS, 2, TABLE), np.float32), 0
        for entries, which, bounds in word_features(texts):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = np.unique(entries[np.unique(which[a:b])])
                own = own[own >= 0]
                counts[fold[d], 1, own] += 1
                counts[fold[d], 0, own] += toxic[d]
                d += 1
        total = counts.sum(0)
        self.evidence = _evidence(*total, self.rate)
        evidence = [_evidence(*(total - own), self.rate) for own in counts]
        del counts
        # Each document counts alike, whatever its length.
        rng, cut, filled = np.random.default_rng(seed), [], []
        for inputs, bounds in _fold_inputs(texts, fold, evidence):
            filled.append(bounds[1:] > bounds[:-1])
            cut += [_cut(inputs, a + rng.choice(windows(b - a), WINDOWS_LEARNT), np.full(WINDOWS_LEARNT, b))
                    for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a]
        if not cut:
            return
        inputs, mask = (np.concatenate(x) for x in zip(*cut, strict=True))
        del cut
        filled = np.concatenate(filled)
        self.weights = gru.fit(inputs, mask, np.repeat(toxic[filled], WINDOWS_LEARNT).astype(np.float32), HIDDEN, TRAINING_STEPS, seed)
        del inputs, mask
        found = np.concatenate([self._document_logits(*x) for x in _fold_inputs(texts, fold, evidence)])
        self.scale = self._calibrate(found[filled], toxic[filled])

    @staticmethod
    def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """The weights that make what :func:`pooled` says of a document a probability."""
        x, line = np.c_[scores, np.ones(len(scores))], np.array([1.0, 0.0, 0.0])
        for _ in range(30):
            p = gru.sigmoid(x @ line)
            slope = x.T @ (p - toxic) + 1e-3 * (line - [1, 0, 0])
            line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3), slope).clip(-1, 1)
        return line

    def scores(self, texts: pa.Array) -> Iterator[float]:
        """From 0 to 1 for every text; a text without words has the share of toxic ones."""
        if self.weights is None:
            yield from (self.rate for _ in range(len(texts)))
            return
        for entries, which, bounds in word_features(texts):
            found = self._document_logits(word_inputs(entries, self.evidence)[which], bounds)
            for x, empty in zip(found, bounds[1:] == bounds[:-1], strict=True):
                yield self.rate if empty else float(gru.sigmoid(self.scale @ [*x, 1.0]))

    def _document_logits(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """What all windows of each document say together."""
        inputs = inputs if len(inputs) else np.zeros((1, INPUTS), np.float32)
        starts = [a + windows(b - a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sizes = np.array([len(x) for x in starts])
        starts, ends, at = np.concatenate(starts), np.repeat(bounds[1:], sizes), np.r_[0, np.cumsum(sizes)]
        found = np.concatenate([gru.logits(self.weights, *_cut(inputs, starts[i : i + 2048], ends[i : i + 2048]))[0] for i in range(0, len(starts), 2048)])
        return np.array([pooled(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)])


def held_out() -> Column:
    """Rows that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that are not held out, or ``TRAINING_ROWS`` of
    them, chosen by a hash of their ids. Null and contradicting labels are left out."""
    known = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("doc_id", "toxic"))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    return Model(rows.column("text"), rows.column("toxic").to_numpy().astype(np.int64))


def with_scores(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with the model's score of every whole text. Null counts as empty."""
    columns, shared = [x for x in docs.columns if x != into], docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(list(shared.value.scores(batch.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in columns), scores], names=[*columns, into])

    return docs.select(columns).mapInArrow(score, T.StructType([*docs.select(columns).schema.fields, T.StructField(into, T.DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``TOXIC`` or more. All stay if the labels teach nothing:
    if none fits a document, or all say the same."""
    model = fit(docs, labels)
    if model.weights is None:
        return docs
    return with_scores(docs, model, "__score").where(F.col("__score") < TOXIC).drop("__score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_scores(docs, fit(docs, table(spark, data_dir, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
