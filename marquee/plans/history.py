"""The history of every movie: what the catalog said about it, and when.

Deliveries are merged into a stored table that keeps one per movie and time of
extraction. Periods are derived when the table is read, so a straggler simply
takes its place in time and may split, move or join periods around it.

One movie may be delivered in every batch and hold a large part of all rows.
Deliveries are therefore compared within a movie's day; only one row per movie
and day is passed on to connect the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.conversions import utc_day
from marquee.plans.silver import MOVIES_COLUMNS, typed_movie_columns
from marquee.sources import bronze
from marquee.sources.merge_log import merge_rows, merged_rows
from marquee.sources.storage import new_work_dir

FACTS = [c for c in MOVIES_COLUMNS if c != "movie_id"]


def typed_deliveries(movies: DataFrame) -> DataFrame:
    """Deliveries that name a movie, typed as silver movies, with their time and file."""
    cols = [c.alias(n) for n, c in typed_movie_columns().items()]
    return movies.where(F.col("id").isNotNull()).select(*cols, "extracted_at", "source_file")


def _one_per_time(deliveries: DataFrame) -> DataFrame:
    """Per movie and time of extraction, the delivery with the greatest source_file."""
    chosen = F.max(F.struct("source_file", *FACTS)).alias("_d")
    return (deliveries.groupBy("movie_id", "extracted_at").agg(chosen)
            .select("movie_id", *[F.col("_d")[c].alias(c) for c in FACTS], "extracted_at", F.col("_d.source_file").alias("source_file")))


def merge_movie_history(movies: DataFrame, root: str) -> None:
    """Merge movie deliveries into the stored history, in any order, once or repeatedly."""
    merge_rows(typed_deliveries(movies), root, _one_per_time)


def version_periods(deliveries: DataFrame) -> DataFrame:
    """One row per version of a movie, with the period in which it was valid.

    ``deliveries`` hold one row per movie_id and extracted_at. Neighbours in time
    that agree in all columns are one version. ``valid_to`` is the start of the
    next version, NULL for the newest.
    """
    days = Window.partitionBy("movie_id").orderBy("_day")
    in_day = Window.partitionBy("movie_id", "_day").orderBy("extracted_at")
    rows = deliveries.select("movie_id", utc_day("extracted_at").alias("_day"), "extracted_at", F.struct(*FACTS).alias("_facts"))

    last = rows.groupBy("movie_id", "_day").agg(F.max_by("_facts", "extracted_at").alias("_last"))
    last = last.select("movie_id", "_day", F.lag("_last").over(days).alias("_yesterday"))
    before = F.coalesce(F.lag("_facts").over(in_day), "_yesterday")
    starts = (rows.join(last, ["movie_id", "_day"]).withColumn("_before", before)
              .where(F.col("_before").isNull() | ~F.col("_facts").eqNullSafe(F.col("_before")))
              .select("movie_id", "_day", "extracted_at", "_facts"))

    counted = starts.groupBy("movie_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("extracted_at").alias("_first"))
    counted = counted.select("movie_id", "_day", (F.sum("_n").over(days) - F.col("_n")).alias("_earlier"),
                             F.lead("_first").over(days).alias("_next_day"))
    return starts.join(counted, ["movie_id", "_day"]).select(
        "movie_id", *[F.col("_facts")[c].alias(c) for c in FACTS],
        (F.col("_earlier") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.col("extracted_at").alias("valid_from"),
        F.coalesce(F.lead("extracted_at").over(in_day), "_next_day").alias("valid_to"))


def stored_deliveries(spark: SparkSession, root: str) -> DataFrame:
    schema = typed_deliveries(spark.createDataFrame([], bronze.MOVIES_SCHEMA)).schema
    return merged_rows(spark, root, T.StructType(schema.fields), _one_per_time)


def movie_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every movie in the stored history."""
    return version_periods(stored_deliveries(spark, root))


def catalog_at(spark: SparkSession, root: str, moment: str) -> DataFrame:
    """The movies as the catalog described them at ``moment``, a timestamp text."""
    at = F.lit(moment).cast("timestamp")
    return movie_history(spark, root).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def movie_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed movie deliveries merged into a history table, as periods."""
    root = new_work_dir(spark, "movie-history")
    merge_movie_history(bronze.bronze_movies(spark, tables_dir), root)
    return movie_history(spark, root)
