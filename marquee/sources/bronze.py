"""Declared schemas of the landing tables and their scans.

Bronze is always read with a declared schema: part files written on
different days may otherwise disagree on a column's physical type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("spoken_languages", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

CREDITS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("crew", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

CSV_DROPS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LANGUAGE_CODES_SCHEMA = T.StructType([
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("english_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("english_name", T.StringType()),
])

SCHEMAS = {
    "bronze_movies": MOVIES_SCHEMA,
    "bronze_credits": CREDITS_SCHEMA,
    "archive_movies": MOVIES_SCHEMA,
    "archive_credits": CREDITS_SCHEMA,
    "csv_drops": CSV_DROPS_SCHEMA,
    "language_codes": LANGUAGE_CODES_SCHEMA,
    "country_codes": COUNTRY_CODES_SCHEMA,
}

MOVIES_JSON_COLUMNS = ("genres", "keywords", "production_companies",
                       "production_countries", "spoken_languages")
CREDITS_JSON_COLUMNS = ("cast", "crew")


def parquet_scan(spark: SparkSession, uri: str | list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Read every part file under one or more URIs (any Hadoop file system)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    uris = [uri] if isinstance(uri, str) else list(uri)
    return reader.parquet(*uris)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of tables: ``<dir>/<name>.parquet``
    when that exists, else ``<dir>/<name>``."""
    single = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if "://" in tables_dir and not tables_dir.startswith("file:"):
        return single
    local = single[len("file:"):] if single.startswith("file:") else single
    return single if os.path.exists(local) else f"{tables_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a landing table with its declared schema."""
    return parquet_scan(spark, table_path(tables_dir, name), SCHEMAS.get(name))


def bronze_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_movies")


def bronze_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_credits")


def archive_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The back catalog of older films, in the form of bronze_movies."""
    return read_table(spark, tables_dir, "archive_movies")


def archive_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_credits")


def csv_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drops")


def language_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "language_codes")


def country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")
