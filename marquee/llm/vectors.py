"""Vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINITE = """coalesce(size(embedding) > 0 and forall(embedding,
    c -> c is not null and not isnan(c) and abs(c) < double('inf')), false)"""


def whole(vectors: DataFrame, scale: int, offset: int = 0, keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Rows (vec_id, *keep, x) with each component c as floor(scale * c) + offset,
    and the number of components.

    NULL and empty vectors and those with a NULL or non-finite component are left
    out, and so are vectors of another length than the one with the smallest vec_id.
    """
    fine = vectors.where(FINITE)
    place = F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding").alias("size"))
    size = fine.agg(F.min(place)["size"]).first()[0] or 0
    number = F.expr(f"transform(embedding, c -> floor({scale} * double(c)) + {offset})")
    return fine.where(F.size("embedding") == size).select("vec_id", *keep, number.alias("x")), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists with ``size`` numbers each, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def summed(rows: DataFrame, part: Callable[[Iterable[pa.RecordBatch]], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of the array that ``part`` makes of a task's rows.
    ``kind`` is bigint or double. The array's size must not grow with the rows."""

    def parts(batches) -> Iterator[pa.RecordBatch]:
        total = np.asarray(part(batches)).ravel()
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    found = rows.mapInArrow(parts, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = found.toPandas().sort_values("place")["value"]
    return out.to_numpy(np.int64 if kind == "bigint" else np.float64)
