"""Token ids of a corpus in compact shards, compressed by pair replacement.

A shard holds the ids of some consecutive documents. Frequent pairs of neighbouring ids are
replaced by new symbols, again and again; the rules say what each symbol stands for. As
the length of every symbol's expansion is stored, any range of ids can be decoded without
what lies before it."""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.tables import stored, table
from airlens.llm.words import LOWER, NOT_SPACE, pieces, prefix_hashes, range_hashes, text_bytes, word_ranges

#: The id after each document.
END = 1
#: Ids of a shard, unless one document has more.
SHARD_IDS = 1 << 21
#: Rounds of pair replacement, new symbols a round, and the least count of a pair worth one.
ROUNDS, ROUND_RULES, LEAST = 6, 2600, 24
#: Bins in which pairs are counted at first.
BINS = 1 << 20
#: Words whose ids are kept, and the most ids of such a word.
KNOWN, KNOWN_IDS = 1 << 19, 12
#: New words that are encoded as one line.
LINE = 64

ASCII_LETTERS = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)])

_SHARD = ("part int, shard int, doc_ids array<long>, sizes array<long>, symbols binary, width int, "
          "rules binary, first_symbols array<long>, expansions binary")


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes whole texts. The ids of words that came before are kept in a table of fixed
    size, where a new word takes the place of an old one."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        one, two, comma, stop, both, upper = self.encode(["one", "two", ",", ".", " one,\n\t two. ", "ONE"])
        #: Whether white space only separates words, and a comma or full stop after a letter
        #: stands for itself, so that each word can be encoded alone.
        self.by_word = both == one + comma + two + stop
        self.any_case = upper == one
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        #: The ids that only stand at the end of a word, where the tokenizer has such.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for x, i in vocabulary.items() if suffix and x.endswith(suffix)]] = True
        self.known, self.sizes = np.zeros(KNOWN, np.uint64), np.zeros(KNOWN, np.int64)
        self.ids = np.zeros((KNOWN, KNOWN_IDS), np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has. Words of letters are encoded
        in lines, which costs a third; their last ids tell them apart. A line with more such
        ids than words is encoded word by word."""
        alone = np.flatnonzero(~np.fromiter(map(str.isalpha, words), bool, len(words))) if self.last.any() else np.arange(len(words))
        in_line = np.delete(np.arange(len(words)), alone)
        lines = [in_line[i : i + LINE] for i in range(0, len(in_line), LINE)]
        counts, parts, order = np.zeros(len(words), np.int64), [], []
        for line, ids in zip(lines, self.encode([" ".join([words[i] for i in line]) for line in lines]), strict=True):
            ids = np.array(ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(line) and ends[-1] == len(ids):
                counts[line] = np.diff(ends, prepend=0)
                parts.append(ids), order.append(line)
            else:
                alone = np.append(alone, line)
        found = self.encode([words[i] for i in alone])
        counts[alone] = np.fromiter(map(len, found), np.int64, len(found))
        parts.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(counts[alone].sum())))
        order = np.concatenate([*order, alone])
        # From the order of encoding to that of the words.
        begins = np.zeros(len(words), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts)[ranges(begins, counts)], counts

    def documents(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some documents at a time, all their ids and how many each has, ends included."""
        data, offsets = text_bytes(texts)
        for first, last in pieces(offsets):
            part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            if not self.by_word:
                found = self.encode([bytes(part[a:b]).decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                yield np.array([i for x in found for i in [*x, END]], np.uint32), np.array([len(x) + 1 for x in found])
                continue
            lower = LOWER[part]
            if self.any_case and not any(x in lower.tobytes() for x in self.special):
                part = lower
            starts, ends = word_ranges(part, bounds, NOT_SPACE)
            # A comma or full stop that follows a letter at the end of a word is its own.
            mark = ends - 1
            apart = ((part[mark] == ord(",")) | (part[mark] == ord("."))) & (ends - starts > 1) & ASCII_LETTERS[part[mark - 1]]
            at = np.flatnonzero(apart)
            starts, ends = np.insert(starts, at + 1, mark[at]), np.insert(np.where(apart, mark, ends), at + 1, ends[at])
            which, ids, sizes = self._look_up(part, starts, ends)
            # The end id is the last entry, and follows the last word of each document.
            which = np.insert(which, np.searchsorted(starts, bounds[1:]), len(sizes) - 1)
            begins, counts = np.cumsum(sizes) - sizes, sizes[which]
            yield ids[ranges(begins[which], counts)], np.diff(np.cumsum(counts)[which == len(sizes) - 1], prepend=0)

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which distinct word each one is, the ids of all distinct words and of the end, and
        how many each has."""
        hashes, example, which = np.unique(range_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        place = (hashes % np.uint64(KNOWN)).astype(np.int64)
        new = np.flatnonzero(self.known[place] != hashes)
        sizes, rows = self.sizes[place], self.ids[place]
        text = data.tobytes()
        flat, counts = self.encode_words([text[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)])
        width = max(KNOWN_IDS, int(counts.max(initial=0)))
        if width > KNOWN_IDS:
            rows = np.pad(rows, ((0, 0), (0, width - KNOWN_IDS)))
        rows[np.repeat(new, counts), ranges(np.zeros_like(counts), counts)] = flat
        sizes[new] = counts
        short = new[counts <= KNOWN_IDS]
        # If two new words have one place, the same one must win in every column.
        short = short[np.unique(place[short], return_index=True)[1]]
        self.known[place[short]], self.sizes[place[short]], self.ids[place[short]] = hashes[short], sizes[short], rows[short, :KNOWN_IDS]
        return which, np.append(rows[np.arange(width) < sizes[:, None]], np.uint32(END)), np.append(sizes, 1)


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(path)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Symbols for the ids, the pair that each new symbol stands for, and the first new
    symbol of each round, at last the next free one."""
    symbols, rules = ids.astype(np.uint32), []
    firsts = [int(ids.max(initial=END)) + 1]
    for _ in range(ROUNDS):
        bins = (symbols[:-1] * np.uint32(0x9E3779B1) + (symbols[1:] ^ symbols[1:] >> np.uint32(7)) * np.uint32(0x85EBCA6B)) >> np.uint32(12)
        counts = np.bincount(bins, minlength=BINS)
        frequent = np.flatnonzero(counts >= LEAST)
        if len(frequent) > ROUND_RULES:
            frequent = frequent[np.argpartition(counts[frequent], -ROUND_RULES)[-ROUND_RULES:]]
        if not len(frequent):
            break
        rule = np.full(BINS, -1, np.int16)
        rule[frequent] = np.arange(len(frequent))
        new = rule[bins]
        at = np.flatnonzero(new >= 0)
        new = new[at]
        # Pairs that share a bin are rare; one of them stands for it, others wait a round.
        pairs, example = np.stack([symbols[at], symbols[at + 1]], 1).view(np.uint64)[:, 0], np.zeros(len(frequent), np.uint64)
        example[new] = pairs
        same = example[new] == pairs
        at, new = at[same], new[same]
        # Of overlapping pairs, every second is replaced.
        nth = np.arange(len(at))
        other = (nth - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, nth, 0))) % 2 == 0
        at, new = at[other], new[other]
        symbols[at] = new + np.uint32(firsts[-1])
        symbols = np.delete(symbols, at + 1)
        rules.append(example.view(np.uint32).reshape(-1, 2).astype(np.int64))
        firsts.append(firsts[-1] + len(frequent))
    return symbols, np.concatenate([np.zeros((0, 2), np.int64), *rules]), firsts


def expansion_lengths(rules: np.ndarray, firsts: list[int]) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = np.ones(firsts[-1], np.int64)
    for first, end in zip(firsts[:-1], firsts[1:], strict=True):
        lengths[first:end] = lengths[rules[first - firsts[0] : end - firsts[0]]].sum(1)
    return lengths[firsts[0] :]


def expand(symbols: np.ndarray, rules: np.ndarray, firsts: list[int]) -> np.ndarray:
    for first in firsts[-2::-1]:
        pair = symbols >= first
        at = np.cumsum(1 + pair) - 1 - pair
        stands_for = rules[symbols[pair] - firsts[0]]
        symbols = np.repeat(symbols, 1 + pair)
        symbols[at[pair]], symbols[at[pair] + 1] = stands_for.T
    return symbols


class Shard:
    """A stored shard, of which any range of ids can be read."""

    def __init__(self, row: dict) -> None:
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
        rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
        first, free = row["first_symbols"][0], row["first_symbols"][-1]
        #: What each symbol stands for, in a row, and how many ids that is.
        self.expansions = expand(np.arange(free), rules, row["first_symbols"]).astype("<u4")
        self.lengths = np.r_[np.ones(first, np.int64), np.frombuffer(row["expansions"], "<u4").astype(np.int64)]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.starts = np.r_[0, np.cumsum(self.lengths[self.symbols])]

    def ids(self, start: int, end: int) -> np.ndarray:
        first = int(np.searchsorted(self.starts, start, "right")) - 1
        last = int(np.searchsorted(self.starts, end, "left"))
        symbols = self.symbols[first:last]
        found = self.expansions[ranges(self.begins[symbols], self.lengths[symbols])]
        return found[start - self.starts[first] : end - self.starts[first]]


def _row(part: int, shard: int, ids: list[np.ndarray], doc_ids: list, sizes: list[np.ndarray]) -> pa.RecordBatch:
    symbols, rules, firsts = compress(np.concatenate(ids))
    width = 2 if firsts[-1] <= 1 << 16 else 4
    row = {"part": part, "shard": shard, "doc_ids": doc_ids, "sizes": np.concatenate(sizes).tolist(),
           "symbols": symbols.astype(f"<u{width}").tobytes(), "width": width, "rules": rules.astype("<u4").tobytes(),
           "first_symbols": firsts, "expansions": expansion_lengths(rules, firsts).astype("<u4").tobytes()}
    kinds = {"part": pa.int32(), "shard": pa.int32(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
             "width": pa.int32(), "first_symbols": pa.list_(pa.int64())}
    return pa.RecordBatch.from_pylist([row], pa.schema([(k, kinds.get(k, pa.binary())) for k in row]))


def write_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The shards of all texts' ids, in ascending order of doc_id, nulls first, written to
    the shared folder and read back.

    ``tokenizer`` is the path of a file for the tokenizers library, which every executor
    has. A null text counts as empty: it has only the end id. Documents with equal ids each
    have their own entry."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, shard = encoder(tokenizer).documents, TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes, held = [], [], [], 0
        for batch in batches:
            at = 0
            for found, counts in encode_texts(batch.column("text")):
                ids.append(found), sizes.append(counts)
                doc_ids += batch.column("doc_id")[at : at + len(counts)].to_pylist()
                at, held = at + len(counts), held + len(found)
                if held >= SHARD_IDS:
                    yield _row(part, shard, ids, doc_ids, sizes)
                    ids, doc_ids, sizes, held, shard = [], [], [], 0, shard + 1
        if held:
            yield _row(part, shard, ids, doc_ids, sizes)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(encode, _SHARD), "tokens")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard, ends = Shard(row), np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            # Parts of the shard are decoded in turn.
            crcs, step = [], 512
            for at in range(0, len(ends), step):
                begin, last = int(starts[at]), min(at + step, len(ends)) - 1
                ids = shard.ids(begin, int(ends[last]))
                crcs += [zlib.crc32(ids[a - begin : b - begin]) for a, b in zip(starts[at : last + 1], ends[at : last + 1], strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(starts), pa.array(row["sizes"], pa.int64()), pa.array(crcs, pa.int64())],
                names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in written shards; start
    counts the ids of all documents before it. One task adds up the sizes of the shards,
    a row for each ``SHARD_IDS`` ids."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x)
    places = shards.select("part", "shard", size.alias("size")).select(
        "part", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    read = shards.mapInArrow(_read, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.join(places, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the ids of all texts and reads them back, by default with the word tokenizer in
    the folder that the environment variable TOKENIZER_DIR names."""
    return read_tokens(write_tokens(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ids of every document lie in the written archive, and their checksum."""
    return tokens(table(spark, data_dir, "documents"))
