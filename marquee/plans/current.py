"""Newest-version views of the two feeds.

The feeds redeliver movies with changing values; the current version of a
movie is its row with the greatest ``extracted_at``, then the greatest
``source_file``. These helpers select only the columns a query needs before
reducing, so the JSON a query does not use is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.conversions import cast_string
from marquee.functions.json import parse_json_array
from marquee.operators.versions import latest_per_key
from marquee.plans.silver import CHILD_TABLES, build_child, movies_columns

MOVIE_SCALARS = ("id", "title", "budget", "homepage", "original_language", "original_title",
                 "overview", "popularity", "release_date", "revenue", "runtime", "status",
                 "tagline", "vote_average", "vote_count")


def current_movie_rows(movies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Newest bronze row per non-NULL id, with ``id`` and ``columns``."""
    return latest_per_key(movies, "id", ["id", *[c for c in columns if c != "id"]])


def current_credit_rows(credits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Newest bronze credits row per movie_id, with ``movie_id`` and ``columns``."""
    return latest_per_key(credits, "movie_id", ["movie_id", *[c for c in columns if c != "movie_id"]])


def current_movie_facts(movies: DataFrame, columns: Sequence[str], key: bool = False) -> DataFrame:
    """Only the named typed silver columns, for current movies.

    With ``key`` the rows also carry ``movie_key``, the numeric id the
    reduction is partitioned by, for joins that can then skip a shuffle.
    """
    raw = ["id", *[c for c in columns if c != "movie_id"]]
    keys = [F.col("id").alias("movie_key")] if key else []
    return current_movie_rows(movies, raw).select(*keys, *movies_columns(set(columns)))


def current_child(movies: DataFrame, name: str, extra_fields: Sequence[str] = (),
                  keep: Sequence[str] = ()) -> DataFrame:
    """A movies-feed child table built from current movies only."""
    spec = CHILD_TABLES[name]
    rows = current_movie_rows(movies, [spec.json_column, *keep])
    return build_child(spec, rows, tuple(extra_fields), keep=tuple(F.col(k) for k in keep))


def current_credits_child(credits: DataFrame, name: str, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Cast or crew flattened from each movie's current credits row.

    Rows carry ``movie_key``, the numeric movie id the reduction is
    partitioned by, so distinct (movie, person) sets and joins on it need no
    further shuffle.
    """
    spec = CHILD_TABLES[name]
    cols = [spec.json_column] + (["title"] if spec.keep_title else [])
    rows = current_credit_rows(credits, cols)
    return build_child(spec, rows, tuple(extra_fields), keep=(F.col("movie_id").alias("movie_key"),))


def current_people(credits: DataFrame, table: str, fields: Sequence[str], where: Callable[[Column], Column],
                   tested: Sequence[str] = ()) -> DataFrame:
    """Different people in each movie's current cast or crew: movie_key, movie_id and ``fields``.

    ``where`` tells by an element, of which it may use ``fields`` and ``tested``, whether
    it counts. Cells are parsed before the newest rows are chosen, so only wanted
    fields of wanted people are shuffled; movies without any have no row.
    """
    element = CHILD_TABLES[table].element
    parsed = parse_json_array(table, T.StructType([element[f] for f in dict.fromkeys([*fields, *tested])]))
    people = F.transform(F.filter(parsed, where), lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    found = credits.select("movie_id", "extracted_at", "source_file", F.array_distinct(people).alias("people"))
    return current_credit_rows(found, ["people"]).select(
        F.col("movie_id").alias("movie_key"), cast_string("movie_id").alias("movie_id"), F.inline("people"))


def people_ids(credits: DataFrame, table: str = "cast", name: str = "person_id") -> DataFrame:
    """Different (movie_key, movie_id, person) of current casts or crews."""
    return current_people(credits, table, ["id"], lambda e: e["id"].isNotNull()).withColumnRenamed("id", name)


def directors(credits: DataFrame) -> DataFrame:
    """Different (movie_key, director_id) of current crews."""
    found = current_people(credits, "crew", ["id"], lambda e: (e["job"] == "Director") & e["id"].isNotNull(), ["job"])
    return found.select("movie_key", F.col("id").alias("director_id"))


def current_child_with_facts(movies: DataFrame, name: str, facts: Sequence[str],
                             extra_fields: Sequence[str] = ()) -> DataFrame:
    """A movies-feed child table of current movies with typed movie columns
    attached to every element row.

    One newest-version reduction carries both the JSON column and the raw
    columns behind ``facts``, so the child rows and the movie facts need no
    second reduction and no join. Rows also carry ``movie_key``, the numeric
    id the reduction is partitioned by: distinct, grouping and self-joins
    keyed on it reuse that partitioning instead of shuffling again.
    """
    from marquee.plans.silver import typed_movie_columns
    spec = CHILD_TABLES[name]
    typed = typed_movie_columns()
    raw = [c for c in facts if c != "movie_id"]
    rows = current_movie_rows(movies, [spec.json_column, *raw])
    keep = (F.col("id").alias("movie_key"), *[typed[c].alias(c) for c in raw])
    return build_child(spec, rows, tuple(extra_fields), keep=keep)
