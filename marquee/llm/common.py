"""Column expressions and table helpers that several text operators share."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """The words of a text column (runs without ASCII white space); none for NULL."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")


def held(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder,
    so that several readers, or a lost executor, don't compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def lookup(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """A held table to join with: broadcast if it has ``max_rows`` narrow rows
    at most, else left for Spark to shuffle and to split where keys are hot."""
    table = held(df)
    return F.broadcast(table) if table.count() <= max_rows else table


#: Bytes that separate words.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
_VALUES = np.where(SPACES, 0, np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit spread over all others; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _weights(bits: int) -> np.ndarray:
    """An odd factor for each of 2^bits places in a word."""
    return mixed(np.arange(1, (1 << bits) + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in which every byte counts with its place."""
    b = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], SPACES[b], [True]])
    starts = np.flatnonzero(space[:-2] & ~space[1:-1])
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.flatnonzero(~space[1:-1] & space[2:]) + 1 - starts
    weights = _weights(max(6, int(sizes.max() - 1).bit_length()))
    # white space counts as nothing, so a word's sum may run on to the next word
    place = np.arange(starts[0], len(b)) - np.repeat(starts, np.diff(starts, append=len(b)))
    total = np.add.reduceat(_VALUES.take(b[starts[0]:]) * weights.take(place, mode="clip"), starts - starts[0])
    return mixed(total + sizes.astype(np.uint64))
