"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in the codebook of its position.

A part falls into a coarse grid cell. Once per cell, entries are left out that
can't be nearest to any point of it: their least distance to the cell's box is
greater than the greatest distance of another entry. Tasks remember what is left
under the cell's coordinates, so each part is compared with few entries, exactly.
All components are whole numbers, so distances, ties and means are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import held, lookup
from marquee.llm.vectors import matrix, summed, whole

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Cells along the widest side of a codebook, and cells that a task remembers per codebook.
SIDES = 8
REMEMBERED = 50_000


class Codebook:
    """The entries of one position and what is known of the cells around them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(np.ptp(entries, axis=0).max()) // SIDES) if entries.size else 1
        self.cells: dict[bytes, int] = {}
        self.near = np.zeros((0, len(entries)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each cell."""
        low = cells[:, None] * self.side
        below, above = low - self.entries, self.entries - (low + self.side - 1)
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
        most = (np.maximum(abs(below), abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Which entries to compare each point with."""
        cells, which = np.unique(points // self.side, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        new = [k for k, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(new) > REMEMBERED:
            self.cells, self.near, new = {}, self.near[:0], list(range(len(keys)))
        self.cells.update((keys[k], len(self.near) + n) for n, k in enumerate(new))
        self.near = np.concatenate([self.near, self._possible(cells[new])])
        return self.near[[self.cells[k] for k in keys]][which.ravel()]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, the first of several."""
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        row, entry = np.nonzero(self.candidates(points))
        far = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(far, np.flatnonzero(np.diff(row, prepend=-1)))
        hit = np.flatnonzero(far == least[row])
        return entry[hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]], least


def _cut(x: np.ndarray) -> np.ndarray:
    """Vectors as (position, vector, component)."""
    return x.reshape(len(x), PARTS, x.shape[1] // PARTS).swapaxes(0, 1)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its parts, rounded down."""
    size = books.shape[0] * books.shape[2]

    def sums(batches) -> np.ndarray:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        known = [Codebook(b) for b in books]
        for b in batches:
            for points, book, to in zip(_cut(matrix(b.column("x"), size)), known, total):
                codes, _ = book.nearest(points)
                order = np.argsort(codes, kind="stable")
                starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                if len(starts):
                    counted = np.column_stack([np.ones(len(points), np.int64), points])[order]
                    to[codes[order][starts]] += np.add.reduceat(counted, starts)
        return total

    total = summed(rows.select("x"), sums, "bigint").reshape(*books.shape[:2], -1)
    count = total[..., :1]
    return np.where(count > 0, total[..., 1:] // np.maximum(count, 1), books)


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label): vec_id, code, error,
    label_error and codebooks_sha256.

    Vectors become whole numbers, floor(256 * component), and are cut into 16 equal
    parts. Each position's codebook starts as that part of the vectors with the 64
    smallest ids and moves to the means of its parts in each round. ``code`` has two
    hex digits a part; ``error`` is the squared distance to the entries and
    ``label_error`` its sum over all rows with the same label, NULL included.

    NULL and empty vectors, those with a NULL or non-finite component and those of
    another length than the first have no code. Of rows that share an id one seeds
    the codebooks; NULL ids seed them last. All are encoded. Fewer than 64 vectors
    give smaller codebooks. Components must be below a million in size, so that
    distances stay exact, and their number a multiple of 16.
    """
    rows, size = whole(vectors, 256, keep=("label",))
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    ids = F.broadcast(rows.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(ENTRIES).withColumnRenamed("vec_id", "_id"))
    first = (rows.join(ids, F.col("vec_id").eqNullSafe(F.col("_id"))).groupBy("vec_id").agg(F.min("x").alias("x"))
             .orderBy(F.col("vec_id").asc_nulls_last()))
    start = [r.x for r in first.collect()]
    books = _cut(np.array(start, np.int64).reshape(len(start), size))
    for _ in range(rounds if start else 0):
        books = _moved(rows, books)

    def coded(batches):
        known = [Codebook(b) for b in books]
        for b in batches:
            found = [book.nearest(points) for book, points in zip(known, _cut(matrix(b.column("x"), size)))] if b.num_rows else []
            codes = np.array([c for c, _ in found], np.uint8).T.reshape(b.num_rows, -1)
            yield pa.record_batch([b.column("vec_id"), b.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   pa.array(np.sum([e for _, e in found], axis=0, dtype=np.int64).reshape(b.num_rows))],
                                  names=["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    codes = held(rows.mapInArrow(coded, f"vec_id bigint, label {label}, code string, error bigint"))
    labels = lookup(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
