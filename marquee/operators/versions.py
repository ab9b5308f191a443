"""Choosing the newest delivered version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("extracted_at", "source_file")


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Per non-NULL ``key``, the row with the greatest ``order`` columns.

    Implemented as ``max(struct(order..., columns...))`` grouped by key: the
    aggregate is partial, so each task reduces its share of a hot key to one
    row before the shuffle, and a key repeated in a third of all rows costs
    no more than any other. Ties on ``order`` are broken by the remaining
    columns, so the choice is deterministic. Only ``key`` and ``columns`` are
    read from the scan.
    """
    payload = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    best = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(packed).alias("_v")))
    return best.select(key, *[F.col("_v").getField(c).alias(c) for c in columns if c != key])
