"""Removes passages that an earlier document has: every window of so many words
gets a rolling (Rabin-Karp) hash, and windows that start in several documents are
cut from all but the first. Overlapping windows merge into whole passages.

Windows are dealt to parts by a second hash, so that equal ones meet in one task.
Before that, each task settles what repeats among its own documents and passes on
one document per window: however many texts share a passage, few copies travel.
Equal windows agree in 64 bits and in their part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import mixed, word_hashes

WINDOW = 50
#: Windows that a task settles at a time, and bytes of text whose windows share a part.
SETTLED = 2_000_000
PART_BYTES = 8_000_000

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_LAST = 2 ** 63 - 1


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of an odd base, modulo 2^64."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def window_hashes(words: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """The rolling hash of each window of ``length`` word hashes."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    bits = len(words).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, bits)[:len(words)])])
    return mixed((sums[length:] - sums[:-length]) * _powers(pow(base, -1, 1 << 64), bits)[:len(sums) - length])


def _settled(ids: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each window's least document, and of all greater documents with it."""
    order = np.lexsort((ids, windows))
    new = np.append(True, windows[order][1:] != windows[order][:-1])[:len(order)]
    least = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order[new], order[ids[order] > ids[least]]


def _lists(windows: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The parts in ``part``, which is sorted, and the windows of each as a list."""
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    offsets = pa.array(np.append(starts, len(part)).astype(np.int32))
    return part[starts], pa.ListArray.from_arrays(offsets, pa.array(windows.view(np.int64)))


def repeated_windows(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """(_id, windows): hashes of each document's windows that also start in a
    document with a smaller id. A NULL doc_id is greater than all others."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    def dealt(batches) -> Iterator[pa.RecordBatch]:
        ids, found, n = [], [], 0

        def flush() -> pa.RecordBatch:
            doc = np.repeat(np.array(ids, np.int64), [len(w) for w, _ in found])
            windows, part = (np.concatenate(x) for x in zip(*found))
            first, later = _settled(doc, windows)
            first = first[np.lexsort((doc[first], part[first]))]
            to, lists = _lists(windows[first], part[first])
            who = [np.diff(x, prepend=0) for x in np.split(doc[first], np.cumsum(lists.value_lengths())[:-1])]
            # what is settled already goes along, to any part
            to, who = np.append(to, part[0]), [*who, np.diff(doc[later], prepend=0)]
            lists = pa.concat_arrays([lists, pa.array([windows[later].view(np.int64)], lists.type)])
            return pa.record_batch(
                [pa.array(to.astype(np.int32)), pa.array(np.arange(len(to)) == len(to) - 1), lists,
                 pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in who], pa.binary())],
                names=["part", "settled", "windows", "ids"])

        for b in batches:
            for i, text in zip(b.column("_id").to_pylist(), b.column("text")):
                words = word_hashes(text.as_py())
                if len(words) >= length:
                    part = window_hashes(words, length, _BASES[1]) % np.uint64(parts)
                    found.append((window_hashes(words, length), part.astype(np.int32)))
                    ids.append(i)
                    n += len(part)
                if n >= SETTLED:
                    yield flush()
                    ids, found, n = [], [], 0
        if n:
            yield flush()

    def rows(batches):
        for b in batches:
            for part, settled, windows, ids in zip(*b.columns):
                w = windows.values.to_numpy().view(np.uint64)
                raw = pa.decompress(ids.as_py(), 8 * len(w), "zstd") if len(w) else b""
                yield (part.as_py(), settled.as_py()), np.cumsum(np.frombuffer(raw, np.int64)), w

    def matched(batches) -> Iterator[pa.RecordBatch]:
        for (_, settled), group in groupby(rows(batches), key=lambda r: r[0]):
            ids, windows = (np.concatenate(x) for x in list(zip(*group))[1:])
            later = np.arange(len(ids)) if settled else _settled(ids, windows)[1]
            yield pa.record_batch([pa.array(ids[later]), pa.array(windows[later].view(np.int64))], names=["_id", "window"])

    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("_id"), F.col("text").cast("binary").alias("text"))
    sent = (texts.where("text is not null").mapInArrow(dealt, "part int, settled boolean, windows array<bigint>, ids binary")
            .repartition("part").sortWithinPartitions("part", "settled"))
    return (sent.mapInArrow(matched, "_id bigint, window bigint")
            .groupBy("_id").agg(F.collect_list("window").alias("windows")))


def kept_words(text: bytes, repeated: np.ndarray, length: int) -> tuple[list[bytes], int]:
    """The words outside all ``repeated`` windows, and the number of all words."""
    words = text.split()
    starts = np.flatnonzero(np.isin(window_hashes(word_hashes(text), length), repeated))
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return [w for w, n in zip(words, np.cumsum(steps)) if not n], len(words)


def drop_repeated_windows(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without words in a run of ``length`` words that also
    starts in a document with a smaller doc_id; what is left is joined by one space.

    Adds n_words, the number of words before, and n_removed; both replace columns
    of that name. A NULL text stays NULL and counts no words. Texts with fewer than
    ``length`` words lose none. Rows that share an id are separate documents, neither
    of which is smaller, and a NULL id is greater than all others. Runs are judged on
    the input, not on what is left.
    """

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, windows in zip(b.column("_text"), b.column("_windows")):
                raw = text.as_py()
                if raw is None:
                    out.append((None, 0, 0))
                elif not windows.is_valid:
                    words = raw.split()
                    out.append((b" ".join(words), len(words), 0))
                else:
                    words, n = kept_words(raw, windows.values.to_numpy().view(np.uint64), length)
                    out.append((b" ".join(words), n, n - len(words)))
            new = [pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.record_batch([b.column("_row"), *new], names=["_row", "_text", "_n_words", "_n_removed"])

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    marks = repeated_windows(docs, length).withColumnRenamed("windows", "_windows")
    rows = docs.select(F.struct(*others).alias("_row"), F.coalesce("doc_id", F.lit(_LAST)).alias("_id"),
                       F.col("text").cast("binary").alias("_text"))
    joined = rows.join(marks, "_id", "left").select("_row", "_text", "_windows")
    kind = joined.schema["_row"].dataType.simpleString()
    out = joined.mapInArrow(cut, f"_row {kind}, _text binary, _n_words bigint, _n_removed bigint")
    return out.select(*[F.col("_text").cast("string").alias("text") if c == "text" else F.col("_row")[c].alias(c)
                        for c in docs.columns if c not in ("n_words", "n_removed")],
                      F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"))
