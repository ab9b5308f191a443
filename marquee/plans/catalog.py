"""The catalog as it stands: tables and documents built from newest deliveries only.

The silver tables keep every delivery, so a join of two of them counts repeated
deliveries many times over. The tables here hold each movie's newest facts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.conversions import cast_string
from marquee.functions.json import parse_json_array
from marquee.operators.columns import fill_nulls
from marquee.operators.nested import flatten_json_array
from marquee.operators.versions import latest_per_key
from marquee.plans.current import current_credit_rows, current_movie_rows
from marquee.plans.silver import CHILD_TABLES, TABLE_NAMES, ChildTable, build_movies, movies_columns, sql_over_silver_df
from marquee.sources import bronze
from marquee.sources.storage import checkpoint_root, current_publication, new_work_dir, publish_tables, read_published, table_counts


def _elements(spec: ChildTable, newest: DataFrame) -> DataFrame:
    """The different elements of a JSON column; movies without any have no row."""
    kept = [cast_string(spec.key_column).alias("movie_id"), *(["title"] if spec.keep_title else [])]
    rows = flatten_json_array(newest, kept, spec.json_column, spec.element, spec.fields)
    rows = rows.where(F.coalesce(*[F.col(f).cast("string") for f in spec.fields]).isNotNull())
    return fill_nulls(rows, {spec.filled: spec.sentinel}).distinct()


def publish_catalog(movies: DataFrame, credits: DataFrame, root: str) -> dict:
    """Publish the eight silver tables of newest deliveries under ``root``, at once.

    The newest delivery of a movie is chosen once for all tables, so they agree
    also where two deliveries are equally new.
    """
    checkpoint_root(movies.sparkSession)
    feeds = {"movies": latest_per_key(movies, "id", movies.columns).checkpoint(),
             "credits": latest_per_key(credits, "movie_id", credits.columns).checkpoint()}
    return publish_tables({name: build_movies(feeds["movies"]) if name == "movies"
                           else _elements(CHILD_TABLES[name], feeds[CHILD_TABLES[name].feed]) for name in TABLE_NAMES}, root)


def catalog_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables by name."""
    return {name: read_published(spark, root, name) for name in current_publication(spark, root)["tables"]}


def query_catalog(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Run SQL over the published tables; joins on movie_id count no delivery twice."""
    return sql_over_silver_df(spark, catalog_tables(spark, root), query)


def curated_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the catalog and count the rows and movies of its tables."""
    root = new_work_dir(spark, "catalog")
    publish_catalog(bronze.bronze_movies(spark, tables_dir), bronze.bronze_credits(spark, tables_dir), root)
    return table_counts(spark, catalog_tables(spark, root))


# --- documents ---------------------------------------------------------------------

def _parsed(table: str, *fields: str) -> Column:
    spec = CHILD_TABLES[table]
    return parse_json_array(spec.json_column, T.StructType([spec.element[f] for f in fields]))


def _names(elements: Column) -> Column:
    """The different names in order; an empty list if there are none."""
    names = F.filter(F.transform(elements, lambda e: e["name"]), lambda n: n.isNotNull())
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def _billed(cast: Column) -> Column:
    """The cast by billing order, elements without one last, then by place in the cell."""
    placed = F.transform(cast, lambda e, i: F.struct(e["order"].isNull().alias("last"), e["order"].alias("order"), i.alias("place"), e["name"].alias("name")))
    return F.array_sort(placed)


def movie_documents_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """One document per movie with its names in lists, from its newest deliveries.

    Lists hold each name once: actors in billing order, all others sorted.
    """
    lists = {"genres": "genres", "keywords": "keywords", "companies": "production_companies"}
    facts = ("title", "overview", "release_date", "revenue")
    # names are read before rows are shuffled, so the long cells stay where they are
    described = current_movie_rows(movies.select(
        "id", *facts, "extracted_at", "source_file",
        *[F.array_sort(_names(_parsed(table, "name"))).alias(name) for name, table in lists.items()]), [*facts, *lists])
    described = described.select(F.col("id").alias("_key"), *movies_columns(("movie_id", *facts)), *lists)
    directing = F.filter(_parsed("crew", "job", "name"), lambda e: e["job"] == "Director")
    people = current_credit_rows(credits.select(
        "movie_id", "extracted_at", "source_file", F.array_sort(_names(directing)).alias("directors"),
        _names(_billed(_parsed("cast", "name", "order"))).alias("actors")), ["directors", "actors"])
    none = F.array().cast("array<string>")
    return (described.join(people.withColumnRenamed("movie_id", "_key"), "_key", "left").drop("_key")
            .withColumns({c: F.coalesce(c, none) for c in ("directors", "actors")}))


def movie_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents of all movies as a table, for a search index or an app."""
    root = new_work_dir(spark, "movie-documents")
    publish_tables({"documents": movie_documents_df(bronze.bronze_movies(spark, tables_dir),
                                                    bronze.bronze_credits(spark, tables_dir))}, root)
    return read_published(spark, root, "documents")
