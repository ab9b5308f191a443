"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from marquee.sources.bronze import CREDITS_SCHEMA, MOVIES_SCHEMA

TS = dt.datetime(2024, 5, 1, 12, 0, 0)


def movie_row(id, title="T", genres="[]", extracted_at=TS,
              source_file="s3a://bucket/movies/dt=2024-05-01/part-0.parquet", **kw):
    row = {f.name: None for f in MOVIES_SCHEMA.fields}
    row.update(id=id, title=title, genres=genres, keywords="[]", production_companies="[]",
               production_countries="[]", spoken_languages="[]", extracted_at=extracted_at,
               source_file=source_file)
    row.update(kw)
    return tuple(row[f.name] for f in MOVIES_SCHEMA.fields)


def credit_row(movie_id, title="T", cast="[]", crew="[]", extracted_at=TS,
               source_file="s3a://bucket/credits/dt=2024-05-01/part-0.parquet"):
    return (movie_id, title, cast, crew, extracted_at, source_file)


def movies_df(spark, rows):
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def credits_df(spark, rows):
    return spark.createDataFrame(rows, CREDITS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def as_set(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
