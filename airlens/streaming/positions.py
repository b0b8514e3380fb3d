"""De-duplication of topic messages by the offsets seen so far, kept as intervals.

A topic partition's offsets are handed out one after another, so what was seen of it is a few
stretches with gaps between them. As gaps close, stretches join, and the state shrinks to one
interval for each block of offsets, where a key for each position would grow for ever."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlens.operators.messages import OFFSET_BLOCK, POSITION


def is_seen(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the intervals ``(first, last)``, which are in order."""
    at = np.searchsorted(seen[:, 0], offsets, "right") - 1
    return (at >= 0) & (offsets <= seen[np.maximum(at, 0), 1]) if len(seen) else np.zeros(len(offsets), bool)


def with_offsets(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The intervals after some more offsets; those that touch are joined."""
    both = np.concatenate([seen, np.column_stack([offsets, offsets])])
    both = both[np.argsort(both[:, 0], kind="stable")]
    reached = np.maximum.accumulate(both[:, 1])
    begins = np.flatnonzero(np.r_[True, both[1:, 0] > reached[:-1] + 1])
    return np.column_stack([both[begins, 0], reached[np.r_[begins[1:] - 1, len(both) - 1]]])


def first_deliveries(messages: DataFrame, wanted: Column) -> DataFrame:
    """Each ``wanted`` message of a stream once, however often its position is delivered.

    Offsets of all messages count as seen, so that the intervals close; only wanted ones carry
    their other columns along. A topic partition is dealt in blocks of offsets, so a busy one
    doesn't land in one task."""
    others = [c for c in messages.columns if c not in POSITION]
    rows = messages.select(*POSITION, F.floor(F.col("offset") / OFFSET_BLOCK).alias("_block"), F.coalesce(wanted, F.lit(False)).alias("_wanted"),
                           *[F.when(wanted, F.col(c)).alias(c) for c in others])
    kept = messages.select(*POSITION, *others).schema

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
        for batch in batches:
            offsets = batch["offset"].to_numpy()
            new = ~is_seen(seen, offsets) & ~batch["offset"].duplicated().to_numpy()
            yield batch.loc[new & batch["_wanted"].to_numpy(), kept.names]
            seen = with_offsets(seen, offsets)
        state.update((seen.tobytes(),))

    return rows.groupBy("topic", "partition", "_block").applyInPandasWithState(
        unseen, StructType(kept.fields), "seen binary", "append", "NoTimeout")
