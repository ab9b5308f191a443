"""Analyst questions over the current version of every movie and credits row.

Each question has a DataFrame-level function (taking bronze DataFrames) and a
runnable ``(spark, tables_dir)`` form with its default parameters.

Scale notes that apply throughout:

* Newest-version selection is a partial aggregate (``latest_per_key``), so a
  movie redelivered in a large share of all rows costs one row per task.
* Before joining child tables, each side is reduced to distinct keys, so
  repeated elements cannot inflate totals and sentinels are never join keys.
* Joins carry no hints; adaptive execution picks broadcast joins from
  measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.conversions import release_year
from marquee.functions.json import ID_NAME_ELEMENT, parse_json_array
from marquee.operators.columns import strip_ws
from marquee.operators.distribution import counted_values, exact_median
from marquee.operators.ranking import global_dense_rank
from marquee.plans.current import (
    current_child,
    current_child_with_facts,
    current_credits_child,
    current_movie_facts,
    current_movie_rows,
    current_people,
    directors,
    people_ids,
)
from marquee.plans.silver import movies_columns
from marquee.sources import bronze

# Prolific people present at every catalog size, used as default parameters.
DEFAULT_ACTOR = "Wenmiyn Halescu"
DEFAULT_CREW_MEMBER = "Roze Moero"


def _fold(c):
    """Trim white space at both ends and ignore letter case."""
    return F.lower(strip_ws(c))


# --- top grossing -----------------------------------------------------------

def top_grossing_for_actor_df(movies: DataFrame, credits: DataFrame, name: str,
                              k: int = 1) -> DataFrame:
    """The ``k`` highest-revenue current movies whose current cast lists ``name``."""
    hits = current_people(credits, "cast", ["name"], lambda e: _fold(e["name"]) == _fold(F.lit(name)))
    facts = current_movie_facts(movies, ["movie_id", "title", "revenue"])
    return (facts.join(hits, "movie_id", "left_semi")
                 .orderBy(F.desc_nulls_last("revenue"), F.asc("movie_id"))
                 .limit(k))


def top_grossing_for_actor(spark: SparkSession, tables_dir: str,
                           name: str = DEFAULT_ACTOR, k: int = 1) -> DataFrame:
    return top_grossing_for_actor_df(bronze.bronze_movies(spark, tables_dir),
                                     bronze.bronze_credits(spark, tables_dir), name, k)


def top_grossing_per_actor_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Each cast member's highest-revenue current movie and film count.

    One grouped aggregate: ``min(struct(-revenue, movie_id, title))`` picks the
    best movie (ties by movie_id) while counting films, with map-side partial
    aggregation for prolific people.
    """
    people = people_ids(credits).drop("movie_id")
    facts = current_movie_facts(movies, ["movie_id", "title", "revenue"], key=True)
    joined = people.join(facts, "movie_key")
    best = F.min(F.when(F.col("revenue").isNotNull(),
                        F.struct((-F.col("revenue")).alias("neg"), "movie_id", "title", "revenue")))
    agg = (joined.groupBy("person_id")
                 .agg(best.alias("b"), F.count(F.lit(1)).alias("films"))
                 .where(F.col("b").isNotNull()))
    return agg.select("person_id", F.col("b.movie_id").alias("movie_id"),
                      F.col("b.title").alias("title"), F.col("b.revenue").alias("revenue"),
                      "films")


def top_grossing_per_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_grossing_per_actor_df(bronze.bronze_movies(spark, tables_dir),
                                     bronze.bronze_credits(spark, tables_dir))


# --- revenue by genre, date, company, country, language ------------------------

def _genres_with(movies: DataFrame, facts, by_name_only: bool = False) -> DataFrame:
    """Distinct genre rows of current movies (names non-NULL) with movie facts."""
    g = current_child_with_facts(movies, "genres", facts).where(F.col("name").isNotNull())
    cols = ["movie_key", "movie_id", *([] if by_name_only else [F.col("id").alias("genre_id")]),
            F.col("name").alias("genre_name"), *[c for c in facts if c != "movie_id"]]
    return g.select(*cols).distinct()


def revenue_by_genre_df(movies: DataFrame) -> DataFrame:
    """Movies and revenue per genre, from counts of equal revenues: these are sorted
    into ranges for the exact median, and sums come from them as well."""
    keys = ["genre_id", "genre_name"]
    counted = counted_values(_genres_with(movies, ["revenue"]), keys, "revenue")
    known = F.sum(F.when(F.col("revenue").isNotNull(), F.col("n")))
    totals = counted.groupBy(*keys).agg(F.sum("n").alias("movies"), F.sum(F.col("revenue") * F.col("n")).alias("total_revenue"),
                                        (F.sum(F.col("revenue") * F.col("n")) / known).alias("mean_revenue"))
    return totals.join(exact_median(counted, keys, "revenue").withColumnRenamed("median", "median_revenue"), keys, "left")


def revenue_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_genre_df(bronze.bronze_movies(spark, tables_dir))


def revenue_by_release_period_df(movies: DataFrame) -> DataFrame:
    facts = current_movie_facts(movies, ["movie_id", "release_date", "revenue"])
    return (facts.where(F.col("release_date").isNotNull())
                 .groupBy(release_year("release_date").alias("release_year"),
                          F.month("release_date").cast("int").alias("release_month"))
                 .agg(F.count(F.lit(1)).alias("movies"),
                      F.sum("revenue").alias("total_revenue"),
                      F.avg("revenue").alias("mean_revenue")))


def revenue_by_release_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_release_period_df(bronze.bronze_movies(spark, tables_dir))


def revenue_by_year_or_month_df(movies: DataFrame) -> DataFrame:
    """Revenue by release year and, over all years together, by month: each movie
    counts once in either, in one aggregation."""
    facts = current_movie_facts(movies, ["movie_id", "release_date", "revenue"]).where(F.col("release_date").isNotNull())
    periods = F.array(F.struct(F.lit("year").alias("grain"), release_year("release_date").alias("period")),
                      F.struct(F.lit("month").alias("grain"), F.month("release_date").cast("int").alias("period")))
    return (facts.select("revenue", F.inline(periods)).groupBy("grain", "period")
                 .agg(F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("total_revenue"),
                      F.avg("revenue").alias("mean_revenue")))


def revenue_by_year_or_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_year_or_month_df(bronze.bronze_movies(spark, tables_dir))


def release_competition_df(movies: DataFrame, days: int = 14) -> DataFrame:
    """Per movie, the films that share a genre and came out within ``days`` of it.

    Films are counted, never paired. Those that share any genre number: the sum over
    all subsets of the movie's genres of the films that have the whole subset, added
    for subsets of odd size and subtracted for even ones. So each rival counts once
    however many genres it shares. Films are summed up per subset and release date first.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform(
        parse_json_array("genres", ID_NAME_ELEMENT), lambda e: e["name"]), lambda n: n.isNotNull())))
    rows = current_movie_rows(movies, ["budget", "release_date", "revenue", "genres"]).select(
        *movies_columns(("movie_id", "budget", "release_date", "revenue")), F.coalesce(names, F.array().cast("array<string>")).alias("names"))
    rows = rows.where(F.col("release_date").isNotNull())
    # all non-empty subsets: each genre doubles what the ones before it gave
    subsets = F.aggregate("names", F.array(F.array().cast("array<string>")),
                          lambda found, g: F.concat(found, F.transform(found, lambda s: F.array_append(s, g))))
    each = rows.select("movie_id", "release_date", "budget", F.explode(F.filter(subsets, lambda s: F.size(s) > 0)).alias("subset"))
    dated = each.groupBy("subset", "release_date").agg(F.count(F.lit(1)).alias("films"), F.sum("budget").alias("sum"))
    near = Window.partitionBy("subset").orderBy(F.unix_date("release_date")).rangeBetween(-days, days)
    around = dated.select("subset", "release_date", F.sum("films").over(near).alias("films"), F.sum("sum").over(near).alias("sum"))
    sign = F.when(F.size("subset") % 2 == 1, 1).otherwise(-1)
    counted = each.join(around, ["subset", "release_date"]).groupBy("movie_id").agg(
        F.sum(sign * F.col("films")).alias("films"), F.sum(sign * F.coalesce("sum", F.lit(0.0))).alias("sum"))
    # the movie itself is among the films around it
    return rows.join(counted, "movie_id", "left").select(
        "movie_id", "release_date", "revenue", F.coalesce(F.col("films") - 1, F.lit(0)).cast("bigint").alias("rivals"),
        F.coalesce(F.col("sum") - F.coalesce("budget", F.lit(0.0)), F.lit(0.0)).alias("rival_budget"))


def release_competition(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    return release_competition_df(bronze.bronze_movies(spark, tables_dir), days)


def revenue_by_company_df(movies: DataFrame) -> DataFrame:
    """Companies ranked by the total revenue of their current movies."""
    comp = current_child_with_facts(movies, "production_companies", ["revenue"])
    comp = (comp.where(F.col("id") != F.lit(-9999))
                .select("movie_key", "movie_id", F.col("id").alias("company_id"), "name", "revenue"))
    pairs = comp.select("movie_key", "company_id", "revenue").distinct()
    totals = (pairs
                   .groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("movies"),
                        F.sum("revenue").alias("total_revenue"),
                        F.avg("revenue").alias("mean_revenue")))
    name_movies = (comp.where(F.col("name").isNotNull())
                       .select("movie_key", "company_id", "name").distinct()
                       .groupBy("company_id", "name").agg(F.count(F.lit(1)).alias("n")))
    names = (name_movies.groupBy("company_id")
                        .agg(F.min(F.struct((-F.col("n")).alias("neg"), "name")).alias("b"))
                        .select("company_id", F.col("b.name").alias("company_name")))
    out = totals.join(names, "company_id", "left")
    ranked = global_dense_rank(out, "total_revenue", "revenue_rank", descending=True)
    return ranked.select("company_id", "company_name", "movies", "total_revenue",
                         "mean_revenue", "revenue_rank")


def revenue_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_company_df(bronze.bronze_movies(spark, tables_dir))


def revenue_by_country_df(movies: DataFrame, country_codes: DataFrame) -> DataFrame:
    c = current_child_with_facts(movies, "production_countries", ["revenue", "budget"])
    pairs = (c.where(F.col("iso_3166_1") != F.lit("XX"))
              .select("movie_key", "iso_3166_1", "revenue", "budget").distinct())
    agg = (pairs
                .groupBy("iso_3166_1")
                .agg(F.count(F.lit(1)).alias("movies"),
                     F.sum("revenue").alias("total_revenue"),
                     F.sum("budget").alias("total_budget")))
    names = country_codes.select("iso_3166_1", "english_name")
    return (agg.join(names, "iso_3166_1", "left")
               .select("iso_3166_1", "english_name", "movies", "total_revenue", "total_budget"))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_country_df(bronze.bronze_movies(spark, tables_dir),
                                 bronze.country_codes(spark, tables_dir))


def revenue_by_language_df(movies: DataFrame, language_codes: DataFrame) -> DataFrame:
    facts = current_movie_facts(movies, ["movie_id", "original_language", "revenue"])
    agg = (facts.groupBy("original_language")
                .agg(F.count(F.lit(1)).alias("movies"),
                     F.sum("revenue").alias("total_revenue"),
                     F.avg("revenue").alias("mean_revenue")))
    names = language_codes.select(F.col("iso_639_1").alias("original_language"), "english_name")
    return (agg.join(names, "original_language", "left")
               .select("original_language", "english_name", "movies", "total_revenue",
                       "mean_revenue"))


def revenue_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_language_df(bronze.bronze_movies(spark, tables_dir),
                                  bronze.language_codes(spark, tables_dir))


def genre_pair_cooccurrence_df(movies: DataFrame) -> DataFrame:
    """Pairs of genre names on the same current movie (a movie lists few genres)."""
    g = _genres_with(movies, ["revenue"], by_name_only=True)
    a = g.select("movie_key", F.col("genre_name").alias("genre_a"), "revenue")
    b = g.select("movie_key", F.col("genre_name").alias("genre_b"))
    return (a.join(b, "movie_key").where(F.col("genre_a") < F.col("genre_b"))
             .groupBy("genre_a", "genre_b")
             .agg(F.count(F.lit(1)).alias("movies"), F.avg("revenue").alias("mean_revenue")))


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_cooccurrence_df(bronze.bronze_movies(spark, tables_dir))


def roi_by_genre_year_df(movies: DataFrame) -> DataFrame:
    g = (_genres_with(movies, ["budget", "revenue", "release_date"], by_name_only=True)
         .where((F.col("budget") > 0) & (F.col("revenue") > 0) & F.col("release_date").isNotNull()))
    return (g
             .groupBy("genre_name", release_year("release_date").alias("release_year"))
             .agg(F.count(F.lit(1)).alias("movies"),
                  F.sum("budget").alias("total_budget"),
                  F.sum("revenue").alias("total_revenue"))
             .withColumn("roi", F.col("total_revenue") / F.col("total_budget")))


def roi_by_genre_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roi_by_genre_year_df(bronze.bronze_movies(spark, tables_dir))


def rolling_release_counts_df(movies: DataFrame) -> DataFrame:
    """Movies per (genre, year) and their three-year trailing mean.

    Counts are first reduced to one row per (genre, year); the window then
    runs over those few rows per genre, and missing years count as zero
    because a range frame over the year value only sums years present.
    """
    g = (_genres_with(movies, ["release_date"], by_name_only=True)
         .where(F.col("release_date").isNotNull()))
    counts = (g
               .groupBy("genre_name", release_year("release_date").alias("release_year"))
               .agg(F.count(F.lit(1)).alias("movies")))
    w = Window.partitionBy("genre_name").orderBy("release_year").rangeBetween(-2, 0)
    return counts.withColumn("moving_avg", F.sum("movies").over(w) / F.lit(3.0))


def rolling_release_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_release_counts_df(bronze.bronze_movies(spark, tables_dir))


def weighted_rating_ranking_df(movies: DataFrame, n: int = 250) -> DataFrame:
    """Top ``n`` current movies by the vote-count-weighted rating.

    C and m come from one global aggregate, read as two numbers; m is the
    exact 0.9 discrete percentile of vote counts.
    """
    facts = current_movie_facts(movies, ["movie_id", "title", "vote_count", "vote_average"])
    voted = facts.where(F.col("vote_count") > 0)
    stats = voted.agg(F.avg(F.col("vote_average").cast("double")).alias("C"),
                      F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY vote_count)").alias("m")
                      ).first()
    if stats is None or stats["m"] is None:
        return facts.limit(0).select(F.lit(None).cast("int").alias("rank"), "movie_id", "title",
                                     "vote_count", "vote_average",
                                     F.lit(None).cast("double").alias("score"))
    v = F.col("vote_count").cast("double")
    m = F.lit(float(stats["m"]))
    c = F.lit(float(stats["C"]))
    r = F.col("vote_average").cast("double")
    scored = (voted.where(F.col("vote_count") >= F.lit(int(stats["m"])))
                   .withColumn("score", v / (v + m) * r + m / (v + m) * c))
    top = scored.orderBy(F.desc("score"), F.asc("movie_id")).limit(n)
    w = Window.orderBy(F.desc("score"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "title",
                      "vote_count", "vote_average", "score")


def weighted_rating_ranking(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    return weighted_rating_ranking_df(bronze.bronze_movies(spark, tables_dir), n)


# --- crew and cast collaboration ------------------------------------------------

def director_crew_overlap_df(credits: DataFrame) -> DataFrame:
    """Per director and other crew member: shared films and share of the
    director's films. Both sides are distinct (movie, person) before the join,
    and a movie has few directors, so the join emits at most a few rows per
    crew credit."""
    directed = directors(credits)
    members = people_ids(credits, "crew", "crew_id").drop("movie_id")
    films = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("director_films"))
    together = (directed.join(members, "movie_key")
                         .where(F.col("director_id") != F.col("crew_id"))
                         .groupBy("director_id", "crew_id")
                         .agg(F.count(F.lit(1)).alias("films_together")))
    return (together.join(films, "director_id")
                    .withColumn("share", F.col("films_together") / F.col("director_films"))
                    .select("director_id", "crew_id", "films_together", "director_films", "share"))


def director_crew_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return director_crew_overlap_df(bronze.bronze_credits(spark, tables_dir))


def director_actor_pairs_df(credits: DataFrame, min_movies: int = 2) -> DataFrame:
    """Directors and the actors they cast in at least ``min_movies`` films.

    Only directors with at least ``min_movies`` films and actors with at least
    that many movies can qualify, so both sides are pruned before the join.
    """
    directed = directors(credits)
    films = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("director_films"))
    actors = people_ids(credits, name="actor_id").drop("movie_id")
    busy_actors = (actors.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") >= min_movies).select("actor_id"))
    busy_directors = films.where(F.col("director_films") >= min_movies)
    d = directed.join(busy_directors.select("director_id"), "director_id", "left_semi")
    a = actors.join(busy_actors, "actor_id", "left_semi")
    pairs = (d.join(a, "movie_key")
              .where(F.col("director_id") != F.col("actor_id"))
              .groupBy("director_id", "actor_id")
              .agg(F.count(F.lit(1)).alias("movies_together"))
              .where(F.col("movies_together") >= min_movies))
    return pairs.join(films, "director_id").select("director_id", "actor_id",
                                                  "movies_together", "director_films")


def director_actor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return director_actor_pairs_df(bronze.bronze_credits(spark, tables_dir))


def costar_pairs_df(credits: DataFrame, min_movies: int = 2) -> DataFrame:
    """Unordered pairs of actors sharing at least ``min_movies`` current casts.

    A pair can only qualify if both people have that many movies, so people
    below the bar are removed before the self-join.
    """
    people = people_ids(credits).drop("movie_id")
    busy = (people.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_movies).select("person_id"))
    p = people.join(busy, "person_id", "left_semi")
    a = p.select("movie_key", F.col("person_id").alias("person_a"))
    b = p.select("movie_key", F.col("person_id").alias("person_b"))
    return (a.join(b, "movie_key").where(F.col("person_a") < F.col("person_b"))
             .groupBy("person_a", "person_b")
             .agg(F.count(F.lit(1)).alias("shared_movies"))
             .where(F.col("shared_movies") >= min_movies))


def costar_pairs(spark: SparkSession, tables_dir: str, min_movies: int = 2) -> DataFrame:
    return costar_pairs_df(bronze.bronze_credits(spark, tables_dir), min_movies)


def crew_career_df(movies: DataFrame, credits: DataFrame, name: str,
                   match: str = "exact") -> DataFrame:
    """Every movie and role of crew members matching ``name``."""
    if match not in ("exact", "contains"):
        raise ValueError("match must be 'exact' or 'contains'")
    target = _fold(F.lit(name))
    roles = current_people(credits, "crew", ["id", "name", "department", "job"], lambda e: (
        _fold(e["name"]) == target if match == "exact" else F.contains(_fold(e["name"]), target))).withColumnRenamed("id", "person_id")
    facts = current_movie_facts(movies, ["movie_id", "title", "release_date"])
    return (roles.join(facts, "movie_id", "left")
                 .select("person_id", "name", "movie_id", "title", "release_date",
                         "department", "job"))


def crew_career(spark: SparkSession, tables_dir: str, name: str = DEFAULT_CREW_MEMBER,
                match: str = "exact") -> DataFrame:
    return crew_career_df(bronze.bronze_movies(spark, tables_dir),
                          bronze.bronze_credits(spark, tables_dir), name, match)


def actor_filmography_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    cast = current_credits_child(credits, "cast", extra_fields=("order",))
    roles = (cast.where(F.col("id").isNotNull())
                 .select(F.col("id").alias("person_id"), "movie_id", "character",
                         F.col("order").alias("billing"))
                 .distinct())
    facts = current_movie_facts(movies, ["movie_id", "title", "release_date"])
    return roles.join(facts, "movie_id", "left").select(
        "person_id", "movie_id", "character", "billing", "title", "release_date")


def actor_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_filmography_df(bronze.bronze_movies(spark, tables_dir),
                                bronze.bronze_credits(spark, tables_dir))


def crew_size_vs_revenue_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    crew = current_credits_child(credits, "crew").where(F.col("department").isNotNull())
    sizes = (crew.groupBy("movie_id", "department")
                 .agg(F.count_distinct("id").alias("people"),
                      F.count(F.lit(1)).alias("credits")))
    facts = current_movie_facts(movies, ["movie_id", "budget", "revenue"])
    return sizes.join(facts, "movie_id").select("movie_id", "department", "people", "credits",
                                                "budget", "revenue")


def crew_size_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crew_size_vs_revenue_df(bronze.bronze_movies(spark, tables_dir),
                                   bronze.bronze_credits(spark, tables_dir))


def gender_share_by_department_year_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    crew = current_credits_child(credits, "crew").where(
        F.col("id").isNotNull() & F.col("department").isNotNull())
    units = (crew.groupBy("department", "movie_id", "id")
                 .agg(F.max("gender").alias("gender")))
    facts = (current_movie_facts(movies, ["movie_id", "release_date"])
             .where(F.col("release_date").isNotNull())
             .select("movie_id", release_year("release_date").alias("release_year")))
    g = F.col("gender")
    agg = (units.join(facts, "movie_id")
                .groupBy("department", "release_year")
                .agg(F.count(F.lit(1)).alias("people"),
                     F.count(F.when(g == 1, 1)).alias("women"),
                     F.count(F.when(g == 2, 1)).alias("men"),
                     F.count(F.when(g.isNull() | ~g.isin(1, 2), 1)).alias("unknown")))
    known = F.col("women") + F.col("men")
    return agg.withColumn("female_share",
                          F.when(known > 0, F.col("women") / known))


def gender_share_by_department_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_share_by_department_year_df(bronze.bronze_movies(spark, tables_dir),
                                              bronze.bronze_credits(spark, tables_dir))


def person_career_span_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Career span per person over current cast and crew together.

    Credits are first reduced to one row per (person, movie) with cast/crew
    flags, then joined to release years, then grouped per person; departments
    are counted from a separate distinct (person, department) reduction.
    """
    cast = (current_credits_child(credits, "cast").where(F.col("id").isNotNull())
            .select(F.col("id").alias("person_id"), "movie_id",
                    F.lit(True).alias("in_cast"), F.lit(False).alias("in_crew"),
                    F.lit(None).cast("string").alias("department")))
    crew = (current_credits_child(credits, "crew").where(F.col("id").isNotNull())
            .select(F.col("id").alias("person_id"), "movie_id",
                    F.lit(False).alias("in_cast"), F.lit(True).alias("in_crew"), "department"))
    credits_all = cast.unionByName(crew)
    per_movie = (credits_all.groupBy("person_id", "movie_id")
                            .agg(F.max("in_cast").alias("in_cast"),
                                 F.max("in_crew").alias("in_crew")))
    years = (current_movie_facts(movies, ["movie_id", "release_date"])
             .select("movie_id", release_year("release_date").alias("year")))
    spans = (per_movie.join(years, "movie_id", "left")
                      .groupBy("person_id")
                      .agg(F.count(F.lit(1)).alias("movies"),
                           F.count(F.when(F.col("in_cast"), 1)).alias("cast_movies"),
                           F.count(F.when(F.col("in_crew"), 1)).alias("crew_movies"),
                           F.min("year").alias("first_year"),
                           F.max("year").alias("last_year")))
    depts = (credits_all.where(F.col("department").isNotNull())
                        .select("person_id", "department").distinct()
                        .groupBy("person_id").agg(F.count(F.lit(1)).alias("departments")))
    return (spans.join(depts, "person_id", "left")
                 .select("person_id", "movies", "cast_movies", "crew_movies", "first_year",
                         "last_year",
                         F.coalesce(F.col("departments"), F.lit(0)).cast("bigint")
                          .alias("departments")))


def person_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_career_span_df(bronze.bronze_movies(spark, tables_dir),
                                 bronze.bronze_credits(spark, tables_dir))


# --- keywords and titles -----------------------------------------------------------

def _movie_keywords_by_year(movies: DataFrame) -> DataFrame:
    k = (current_child_with_facts(movies, "keywords", ["release_date"])
         .where(F.col("name").isNotNull() & F.col("release_date").isNotNull()))
    return k.select("movie_key", F.col("name").alias("keyword"),
                    release_year("release_date").alias("release_year")).distinct()


def keyword_trends_by_year_df(movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` keywords per release year. The rank filter lets Spark keep a
    per-task top-n per year before the window's shuffle."""
    counts = (_movie_keywords_by_year(movies)
              .groupBy("release_year", "keyword").agg(F.count(F.lit(1)).alias("movies")))
    w = Window.partitionBy("release_year").orderBy(F.desc("movies"), F.asc("keyword"))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= n)
                  .select("release_year", "rank", "keyword", "movies"))


def keyword_trends_by_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return keyword_trends_by_year_df(bronze.bronze_movies(spark, tables_dir), n)


def title_key(c):
    """Lower-cased, white-space runs made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def shared_titles_df(movies: DataFrame) -> DataFrame:
    facts = (current_movie_facts(movies, ["movie_id", "title", "release_date"])
             .where(F.col("title").isNotNull()))
    return (facts.groupBy(title_key(F.col("title")).alias("title_key"))
                 .agg(F.count_distinct("movie_id").alias("movies"),
                      F.min("release_date").alias("first_release"),
                      F.max("release_date").alias("last_release"))
                 .where(F.col("movies") >= 2))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_titles_df(bronze.bronze_movies(spark, tables_dir))


# --- search ---------------------------------------------------------------------------

DEFAULT_TITLE_QUERY = "Lantern"


def title_search_df(movies: DataFrame, query: str) -> DataFrame:
    """Current movies whose folded title or original title contains the folded query."""
    from marquee.functions.text import fold_text, fold_text_udf
    q = fold_text(query) or ""
    facts = current_movie_facts(movies, ["movie_id", "title", "original_title", "release_date",
                                         "popularity"])
    if q == "":
        hits = facts.where(F.col("title").isNotNull())
    else:
        hits = facts.where(F.contains(F.coalesce(fold_text_udf("title"), F.lit("")), F.lit(q))
                           | F.contains(F.coalesce(fold_text_udf("original_title"), F.lit("")),
                                        F.lit(q)))
    return hits.select("movie_id", "title", "release_date", "popularity")


def title_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_TITLE_QUERY) -> DataFrame:
    return title_search_df(bronze.bronze_movies(spark, tables_dir), query)


def revenue_by_director_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Per director (crew job exactly 'Director', by person id): distinct
    current movies directed, how many of them have a current movie row, and
    total and mean revenue over those (NULL revenue ignored), with the name
    on most of the director's credits (ties: smallest name)."""
    crew = current_credits_child(credits, "crew").where(
        (F.col("job") == "Director") & F.col("id").isNotNull())
    directed = crew.select("movie_key", F.col("id").alias("director_id")).distinct()
    names = (crew.where(F.col("name").isNotNull())
                 .groupBy(F.col("id").alias("director_id"), "name").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("director_id")
                 .agg(F.min(F.struct((-F.col("n")).alias("neg"), "name")).alias("b"))
                 .select("director_id", F.col("b.name").alias("director_name")))
    facts = current_movie_facts(movies, ["movie_id", "revenue"], key=True)
    joined = directed.join(facts, "movie_key", "left")
    agg = (joined.groupBy("director_id")
                 .agg(F.count(F.lit(1)).alias("movies"),
                      F.count("movie_id").alias("movies_with_facts"),
                      F.sum("revenue").alias("total_revenue"),
                      F.avg("revenue").alias("mean_revenue")))
    return agg.join(names, "director_id", "left").select(
        "director_id", "director_name", "movies", "movies_with_facts", "total_revenue",
        "mean_revenue")


def revenue_by_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_director_df(bronze.bronze_movies(spark, tables_dir),
                                  bronze.bronze_credits(spark, tables_dir))
