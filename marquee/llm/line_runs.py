"""Deletes later copies of line runs that repeat within or across documents.

Suffixes of every text's line sequence are ranked by prefix doubling: lines
have hashes as ranks, and the rank of 2k lines is made of the ranks of its two
halves. As ranks are hashes, tasks agree on them without an exchange. The
suffix array over all texts is then the grouping of suffixes by rank: suffixes
of equal rank are an interval with a common prefix of so many lines.

A run counts when it has ``min_words`` words. Every such run is covered by the
shortest prefixes that reach that many words from a line on, and those that
reach it up to a line; both are named by two overlapping ranks. All copies but
the first of an interval are deleted, so maximal runs go as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import held

MIN_WORDS = 50


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A rank for pairs of ranks."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line, end line, rank) of the shortest runs of ``min_words`` words
    from and up to each line. Lines without a word take no part."""
    found = [(i, line, n) for i, line in enumerate((text or "").split("\n")) if (n := len(line.split()))]
    total = np.cumsum([0, *(n for _, _, n in found)])
    if total[-1] < min_words:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
    lines = np.array([i for i, _, _ in found])
    size = len(found)
    ends = np.searchsorted(total, total[:-1] + min_words)
    begins = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    a = np.concatenate([np.arange(size), begins])
    b = np.concatenate([ends, np.arange(1, size + 1)])
    fits = (a >= 0) & (b <= size)
    both = np.sort(a[fits] * (size + 1) + b[fits])
    a, b = np.divmod(both[np.concatenate([[True], both[1:] != both[:-1]])], size + 1)
    rank = np.array([xxhash.xxh3_64_intdigest(line) for _, line, _ in found], np.uint64)
    names, width = np.zeros(len(a), np.uint64), 1
    while True:
        now = (b - a >= width) & (b - a < 2 * width)
        names[now] = _joined(_joined(rank[a[now]], rank[b[now] - width]), (b - a)[now].astype(np.uint64))
        if 2 * width > (b - a).max():
            break
        rank = _joined(rank[:-width], rank[width:])
        width *= 2
    return lines[a].astype(np.int32), (lines[b - 1] + 1).astype(np.int32), names.view(np.int64)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(_id, _hash, spans): the line spans of each text that are later copies.

    The first copy is that of the smallest doc_id (NULL last), then of the
    first line. Rows alike in id and text are one text.
    """

    def ranked(batches):
        for b in batches:
            for ids, hashes, texts in zip(*(_slices(b.column(c)) for c in ("doc_id", "_hash", "text"))):
                found = [runs(t.as_py(), min_words) for t in texts]
                at = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                yield pa.record_batch([ids.take(pa.array(at)), hashes.take(pa.array(at)),
                                       *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                      names=["_id", "_hash", "first", "end", "rank"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("_hash"), "text").where("text is not null")
    every = rows.mapInArrow(ranked, "_id bigint, _hash bigint, first int, end int, rank bigint")
    place = F.struct(F.col("_id").isNull().alias("last"), "_id", "_hash", "first")
    intervals = (every.groupBy("rank").agg(F.min(place).alias("_min"), F.max(place).alias("_max"))
                 .where(F.col("_min") != F.col("_max")).select("rank", "_min"))
    return (every.join(intervals, "rank").where(place > F.col("_min"))
            .groupBy("_id", "_hash").agg(F.collect_list(F.struct("first", "end")).alias("spans")))


def _slices(column: pa.Array, rows: int = 512) -> list[pa.Array]:
    return [column.slice(i, rows) for i in range(0, len(column), rows)]


def without_lines(text: str, spans: Sequence) -> str:
    """The text without the lines of the spans."""
    lines = text.split("\n")
    steps = np.zeros(len(lines) + 1, np.int64)
    np.add.at(steps, [s["first"] for s in spans], 1)
    np.add.at(steps, [s["end"] for s in spans], -1)
    return "\n".join(line for line, n in zip(lines, np.cumsum(steps)) if not n)


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, drop_empty: bool = False) -> DataFrame:
    """``docs`` with later copies of runs deleted from text.

    Texts without such runs, NULL and empty texts stay as they are. With
    ``drop_empty``, rows of which no word is left are dropped, as copies of
    others. A column n_chars, if there is one, follows the new length.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else without_lines(t, s) for t, s in zip(texts, spans)], dtype=object)

    cuts = held(repeated_runs(docs, min_words))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "text", F.xxhash64("text").alias("_h"))
    out = rows.join(cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash")), "left")
    out = out.select("_row", "spans", cleaned("text", "spans").alias("_new"))
    if drop_empty:
        out = out.where(F.col("spans").isNull() | F.regexp_like("_new", F.lit(r"[^\x20\x09-\x0D]")))
    new = {"text": F.col("_new"), "n_chars": F.length("_new").cast("long")}
    return out.select(*[(new[c] if c in new else F.col("_row")[c]).alias(c) for c in docs.columns])
