"""Projection, renaming, null filling and small row-level reductions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep and order the named columns; the scan then reads only these."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. ``{"id": "movie_id"}``."""
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones, in a single projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column with its sentinel.

    Only the named columns change; empty strings are left as they are.
    """
    if not defaults:
        return df
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    return df.withColumns(exprs)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the named columns (NULL is a value)."""
    return df.select(*columns).distinct()


def count_distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of distinct key combinations, NULL counting as one value.

    ``count(DISTINCT ...)`` skips NULL, so this counts the rows of
    ``distinct_rows`` instead; the distinct runs as a partial aggregate per
    task before the shuffle.
    """
    return distinct_rows(df, columns).agg(F.count(F.lit(1)).alias("distinct_keys"))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows. Without an order any rows are taken and the scan stops
    early; with one, a top-n is kept per task instead of a full sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any alphabet (not only spaces) at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
