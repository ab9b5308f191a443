"""The eight silver tables built from the two bronze feeds.

``movies`` types the scalar columns of every movie delivery. The seven child
tables flatten one JSON-array column each into one row per element, keeping
a placeholder row for a delivery without elements so that no movie is lost,
and fill one declared key column with a sentinel. All eight are row-local:
the plans are a scan, a projection and a generator, with no shuffle.

Every table keeps bronze's repeats; newest-version selection is a separate
step (``marquee.plans.current``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.versions import latest_per_key
from marquee.functions.conversions import cast_double, cast_float, cast_int, cast_string, parse_date
from marquee.functions.json import (
    CAST_ELEMENT,
    COUNTRY_ELEMENT,
    CREW_ELEMENT,
    ID_NAME_ELEMENT,
    LANGUAGE_ELEMENT,
)
from marquee.operators.nested import flatten_json_array
from marquee.sources import bronze

# Sentinels that replace a missing key in the child tables.
CREDIT_SENTINEL = "0000000000"
ID_SENTINEL = -9999
CODE_SENTINEL = "XX"


@dataclass(frozen=True)
class ChildTable:
    """How one JSON-array column of a feed becomes a silver table."""

    name: str
    feed: str                      # "movies" or "credits"
    json_column: str
    element: T.StructType
    fields: tuple[str, ...]
    filled: str                    # the one column that gets the sentinel
    sentinel: object
    keep_title: bool = False
    defaults: dict = field(default_factory=dict)

    @property
    def key_column(self) -> str:
        return "id" if self.feed == "movies" else "movie_id"

    @property
    def columns(self) -> list[str]:
        return ["movie_id", *(["title"] if self.keep_title else []), *self.fields]


CHILD_TABLES = {
    "cast": ChildTable("cast", "credits", "cast", CAST_ELEMENT,
                       ("cast_id", "character", "credit_id", "gender", "id", "name"),
                       "credit_id", CREDIT_SENTINEL, keep_title=True),
    "crew": ChildTable("crew", "credits", "crew", CREW_ELEMENT,
                       ("credit_id", "department", "gender", "id", "job", "name"),
                       "credit_id", CREDIT_SENTINEL, keep_title=True),
    "genres": ChildTable("genres", "movies", "genres", ID_NAME_ELEMENT,
                         ("id", "name"), "id", ID_SENTINEL),
    "keywords": ChildTable("keywords", "movies", "keywords", ID_NAME_ELEMENT,
                           ("id", "name"), "id", ID_SENTINEL),
    "production_companies": ChildTable("production_companies", "movies", "production_companies",
                                       ID_NAME_ELEMENT, ("id", "name"), "id", ID_SENTINEL),
    "production_countries": ChildTable("production_countries", "movies", "production_countries",
                                       COUNTRY_ELEMENT, ("iso_3166_1", "name"), "iso_3166_1",
                                       CODE_SENTINEL),
    "spoken_languages": ChildTable("spoken_languages", "movies", "spoken_languages",
                                   LANGUAGE_ELEMENT, ("iso_639_1", "name"), "iso_639_1",
                                   CODE_SENTINEL),
}

# Write order of a full rebuild.
TABLE_NAMES = ("cast", "crew", "movies", "genres", "keywords", "production_companies",
               "production_countries", "spoken_languages")

MOVIES_COLUMNS = ("movie_id", "title", "budget", "homepage", "original_language",
                  "original_title", "overview", "popularity", "release_date", "revenue",
                  "runtime", "status", "tagline", "vote_average", "vote_count")


def typed_movie_columns() -> dict:
    """The typed scalar columns of a movie delivery, in silver order, by name."""
    return {
        "movie_id": cast_string("id"),
        "title": F.col("title"),
        "budget": cast_double("budget"),
        "homepage": F.col("homepage"),
        "original_language": F.col("original_language"),
        "original_title": F.col("original_title"),
        "overview": F.col("overview"),
        "popularity": cast_float("popularity"),
        "release_date": parse_date("release_date"),
        "revenue": cast_double("revenue"),
        "runtime": cast_int("runtime"),
        "status": F.col("status"),
        "tagline": F.col("tagline"),
        "vote_average": cast_float("vote_average"),
        "vote_count": cast_int("vote_count"),
    }


def movies_columns(names=None) -> list:
    """Typed silver movie columns (all, or the named ones in silver order)."""
    cols = typed_movie_columns()
    return [c.alias(n) for n, c in cols.items() if names is None or n in names]


def build_movies(movies: DataFrame) -> DataFrame:
    """One typed row per movie delivery; nothing is filled or dropped."""
    return movies.select(*movies_columns())


def build_child(spec: ChildTable, feed: DataFrame, extra_fields: tuple[str, ...] = (),
                flag_placeholder: bool = False, keep: tuple = ()) -> DataFrame:
    """Flatten ``spec.json_column`` of ``feed`` into one row per element."""
    kept = [cast_string(spec.key_column).alias("movie_id"), *keep]
    if spec.keep_title:
        kept.append(F.col("title"))
    fields = (*spec.fields, *[f for f in extra_fields if f not in spec.fields])
    return flatten_json_array(feed, kept, spec.json_column, spec.element, fields,
                              {spec.filled: spec.sentinel}, flag_placeholder=flag_placeholder)


def build_table(name: str, movies: DataFrame | None, credits: DataFrame | None) -> DataFrame:
    if name == "movies":
        return build_movies(movies)
    spec = CHILD_TABLES[name]
    return build_child(spec, credits if spec.feed == "credits" else movies)


def build_silver(movies: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    """All eight silver tables, in write order."""
    return {name: build_table(name, movies, credits) for name in TABLE_NAMES}


# --- runnable queries over a folder of landing tables ---------------------

def silver_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cast credit of every credits delivery."""
    return build_table("cast", None, bronze.bronze_credits(spark, tables_dir))


def silver_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crew credit of every credits delivery."""
    return build_table("crew", None, bronze.bronze_credits(spark, tables_dir))


def silver_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie delivery with typed scalar columns."""
    return build_movies(bronze.bronze_movies(spark, tables_dir))


def silver_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("genres", bronze.bronze_movies(spark, tables_dir), None)


def silver_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("keywords", bronze.bronze_movies(spark, tables_dir), None)


def silver_production_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("production_companies", bronze.bronze_movies(spark, tables_dir), None)


def silver_production_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("production_countries", bronze.bronze_movies(spark, tables_dir), None)


def silver_spoken_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_table("spoken_languages", bronze.bronze_movies(spark, tables_dir), None)


def silver_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight silver tables built on the fly from the landing tables."""
    return build_silver(bronze.bronze_movies(spark, tables_dir),
                        bronze.bronze_credits(spark, tables_dir))


def preview_silver_rows(spark: SparkSession, tables_dir: str, table: str = "cast",
                        n: int = 5) -> DataFrame:
    """Up to ``n`` rows of one silver table; the limit stops the scan early."""
    return silver_views(spark, tables_dir)[table].limit(n)


# An analyst question in SQL over the silver tables: box office per genre. A
# cell can list a genre twice.
DEFAULT_SILVER_SQL = """
SELECT g.name AS genre, COUNT(*) AS movies, SUM(m.revenue) AS total_revenue
FROM movies m JOIN (SELECT DISTINCT movie_id, name FROM genres) g ON g.movie_id = m.movie_id
WHERE g.name IS NOT NULL
GROUP BY g.name
"""


def sql_over_silver_df(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Expose the silver tables as views under their names and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_over_silver(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SILVER_SQL) -> DataFrame:
    """``query`` over silver tables of the newest version of each movie, so that
    joins of tables don't multiply repeated deliveries."""
    movies, credits = bronze.bronze_movies(spark, tables_dir), bronze.bronze_credits(spark, tables_dir)
    current = build_silver(latest_per_key(movies, "id", movies.columns),
                           latest_per_key(credits, "movie_id", credits.columns))
    return sql_over_silver_df(spark, current, query)
