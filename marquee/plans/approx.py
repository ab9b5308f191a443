"""Approximate summaries that stay cheap at catalog scale.

Distinct counts use theta sketches: a sketch keeps at most 2^lg hashes, so
it is exact until a group has that many distinct values and has a relative
standard error of about 1/sqrt(2^lg) beyond. Sketches merge in partial
aggregates, so a hot group costs one sketch per task. Quantiles use Spark's
mergeable percentile summary with a rank accuracy of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.conversions import release_year
from marquee.plans.current import current_child_with_facts, people_ids, current_movie_facts
from marquee.plans.silver import CHILD_TABLES, build_child
from marquee.sources import bronze
from marquee.sources.storage import checkpoint_root

SKETCH_LG = 14
QUANTILE_ACCURACY = 10000


def distinct_estimate(c) -> "F.Column":
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LG))


def approx_distinct_people_by_department_df(credits: DataFrame) -> DataFrame:
    crew = build_child(CHILD_TABLES["crew"], credits)
    return (crew.where(F.col("id").isNotNull() & F.col("department").isNotNull())
                .groupBy("department")
                .agg(distinct_estimate(F.col("id")).cast("bigint").alias("approx_people")))


def approx_distinct_people_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_people_by_department_df(bronze.bronze_credits(spark, tables_dir))


def approx_distinct_keywords_by_year_df(movies: DataFrame) -> DataFrame:
    facts = (current_movie_facts(movies, ["movie_id", "release_date"])
             .where(F.col("release_date").isNotNull())
             .select("movie_id", release_year("release_date").alias("release_year")))
    k = (current_child_with_facts(movies, "keywords", ["release_date"])
         .where(F.col("name").isNotNull() & F.col("release_date").isNotNull()))
    words = (k.groupBy(release_year("release_date").alias("release_year"))
              .agg(distinct_estimate(F.col("name")).cast("bigint").alias("approx_keywords")))
    counts = facts.groupBy("release_year").agg(F.count(F.lit(1)).alias("movies"))
    return counts.join(words, "release_year", "left").select(
        "release_year", "movies", F.coalesce("approx_keywords", F.lit(0)).cast("bigint")
        .alias("approx_keywords"))


def approx_distinct_keywords_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keywords_by_year_df(bronze.bronze_movies(spark, tables_dir))


def approx_revenue_quantiles_by_genre_df(movies: DataFrame) -> DataFrame:
    g = (current_child_with_facts(movies, "genres", ["revenue"])
         .where(F.col("name").isNotNull() & (F.col("revenue") > 0))
         .select("movie_key", F.col("name").alias("genre_name"), "revenue").distinct())
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (g.groupBy("genre_name")
             .agg(F.count(F.lit(1)).alias("movies"), q.alias("q"))
             .select("genre_name", "movies", F.col("q")[0].alias("p25"),
                     F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def approx_revenue_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_revenue_quantiles_by_genre_df(bronze.bronze_movies(spark, tables_dir))


def approx_costar_degree_df(credits: DataFrame) -> DataFrame:
    """Movies and estimated distinct co-stars per person, without listing pairs.

    Each movie's cast becomes one theta sketch; a person's co-stars are the
    union of the sketches of their movies, minus the person.
    """
    members = people_ids(credits).drop("movie_key")
    sketches = members.groupBy("movie_id").agg(
        F.theta_sketch_agg("person_id", SKETCH_LG).alias("s"))
    return (members.join(sketches, "movie_id")
                   .groupBy("person_id")
                   .agg(F.count(F.lit(1)).alias("movies"),
                        F.theta_union_agg("s", SKETCH_LG).alias("u"))
                   .select("person_id", "movies",
                           (F.theta_sketch_estimate("u") - 1).cast("bigint").alias("approx_costars")))


def approx_costar_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_costar_degree_df(bronze.bronze_credits(spark, tables_dir))


def keyword_heavy_hitters_df(movies: DataFrame, support: float = 0.001) -> DataFrame:
    """Keywords with at least ``support`` of all keyword occurrences.

    Occurrences are counted per keyword with map-side combining, which
    already meets the error bound with zero error; the counts are
    materialized once so the total N comes from the reduced table, not from
    a second scan of bronze.
    """
    checkpoint_root(movies.sparkSession)
    k = build_child(CHILD_TABLES["keywords"], movies).where(F.col("name").isNotNull())
    counts = (k.groupBy(F.col("name").alias("keyword"))
               .agg(F.count(F.lit(1)).alias("approx_count")).checkpoint())
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return (counts.where(F.col("approx_count") >= F.lit(support * total))
                  .select("keyword", "approx_count"))


def keyword_heavy_hitters(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    return keyword_heavy_hitters_df(bronze.bronze_movies(spark, tables_dir), support)


def stratified_movie_sample_df(movies: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each current movie kept with probability ``fraction``, decided by a hash
    of its id and the seed alone, so reruns agree and movies are independent;
    per-language counts follow a binomial law."""
    facts = current_movie_facts(movies, ["movie_id", "title", "original_language",
                                         "release_date", "revenue"])
    bits = F.xxhash64(F.lit(seed), F.col("movie_id")).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return facts.where(u < F.lit(fraction)).select("movie_id", "title", "original_language",
                                                   "release_date", "revenue")


def stratified_movie_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return stratified_movie_sample_df(bronze.bronze_movies(spark, tables_dir), fraction, seed)
