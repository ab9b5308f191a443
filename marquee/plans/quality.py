"""Data-quality reports over the raw feeds.

These read every bronze row (repeats included unless a report says
otherwise) and reduce with grouped or global partial aggregates, so each
report is one scan and at most one shuffle of small keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.conversions import utc_day
from marquee.functions.conversions import parse_date
from marquee.functions.json import (
    CAST_ELEMENT,
    COUNTRY_ELEMENT,
    CREW_ELEMENT,
    ID_NAME_ELEMENT,
    LANGUAGE_ELEMENT,
    cell_element_count,
    parse_json_array,
)
from marquee.operators.columns import strip_ws
from marquee.operators.nested import PLACEHOLDER_FLAG
from marquee.operators.versions import latest_per_key
from marquee.plans.silver import CHILD_TABLES, build_child
from marquee.sources import bronze

JSON_ELEMENTS = {
    "genres": ID_NAME_ELEMENT,
    "keywords": ID_NAME_ELEMENT,
    "production_companies": ID_NAME_ELEMENT,
    "production_countries": COUNTRY_ELEMENT,
    "spoken_languages": LANGUAGE_ELEMENT,
    "cast": CAST_ELEMENT,
    "crew": CREW_ELEMENT,
}

LANDING_DAY_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def landing_day(source_file):
    """The date of the ``dt=yyyy-MM-dd`` folder in a landed file's path."""
    text = F.regexp_extract(source_file, LANDING_DAY_PATTERN, 1)
    return F.when(text != "", parse_date(text))


# --- JSON cells -----------------------------------------------------------------

def _cell_state(col: str):
    """The parsed cell and the raw text of one JSON column.

    Each cell is parsed once, in a projection; the classification into
    'null', 'empty', 'bad' and 'elements' and the aggregate read the result.
    """
    return parse_json_array(col, JSON_ELEMENTS[col]), F.col(col)


def _health(df: DataFrame, columns) -> DataFrame:
    parsed_cols = []
    for c in columns:
        parsed, raw = _cell_state(c)
        parsed_cols += [parsed.alias(f"{c}__p"), raw.isNull().alias(f"{c}__isnull"), raw.alias(f"{c}__raw")]
    staged = df.select(*parsed_cols)
    # the blank test only matters for cells that did not parse
    staged = staged.select(*[x for c in columns for x in (
        F.col(f"{c}__p"), F.col(f"{c}__isnull"),
        F.when(F.col(f"{c}__p").isNull() & F.col(f"{c}__raw").isNotNull(),
               F.regexp_replace(f"{c}__raw", r"^\s+|\s+$", "").isin("", "null")).alias(f"{c}__blank"))])
    states = []
    for c in columns:
        p = F.col(f"{c}__p")
        n = cell_element_count(p)
        state = (F.when(F.col(f"{c}__isnull"), "null")
                  .when(p.isNotNull() & (n == 0), "empty")
                  .when(p.isNull() & F.coalesce(F.col(f"{c}__blank"), F.lit(False)), "empty")
                  .when(p.isNull(), "bad")
                  .otherwise("elements"))
        states += [state.alias(f"{c}__s"), n.alias(f"{c}__n")]
    classified = staged.select(*states)
    aggs = []
    for c in columns:
        state, n = F.col(f"{c}__s"), F.col(f"{c}__n")
        aggs += [F.count(F.when(state == "null", 1)).alias(f"{c}__null"),
                 F.count(F.when(state == "empty", 1)).alias(f"{c}__empty"),
                 F.count(F.when(state == "bad", 1)).alias(f"{c}__bad"),
                 F.count(F.when(state == "elements", 1)).alias(f"{c}__cells"),
                 F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"{c}__elements")]
    one = classified.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__null").alias("null_cells"),
                     F.col(f"{c}__empty").alias("empty_arrays"),
                     F.col(f"{c}__bad").alias("bad_cells"),
                     F.col(f"{c}__cells").alias("element_cells"),
                     F.col(f"{c}__elements").alias("elements")) for c in columns]
    return one.select(F.inline(F.array(*rows)))


def json_cell_health_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Per JSON column: missing, empty, unparseable and element-bearing cells.

    Each feed is scanned once with one global aggregate; the result is
    unpivoted to one row per column.
    """
    return (_health(movies, bronze.MOVIES_JSON_COLUMNS)
            .unionByName(_health(credits, bronze.CREDITS_JSON_COLUMNS)))


def json_cell_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_cell_health_df(bronze.bronze_movies(spark, tables_dir),
                               bronze.bronze_credits(spark, tables_dir))


def quarantine_reasons_df(movies: DataFrame) -> DataFrame:
    """Every reason each movie delivery fails keying or typing, one row each."""
    checks = [F.when(F.col("id").isNull(),
                     F.struct(F.lit("null_id").alias("reason"),
                              F.lit(None).cast("string").alias("json_column"))),
              F.when(F.col("release_date").isNotNull() & parse_date("release_date").isNull(),
                     F.struct(F.lit("bad_release_date").alias("reason"),
                              F.lit(None).cast("string").alias("json_column")))]
    for c in bronze.MOVIES_JSON_COLUMNS:
        n = cell_element_count(parse_json_array(c, JSON_ELEMENTS[c]))
        checks.append(F.when(F.col(c).isNotNull() & (F.col(c) != "[]") & (n == 0),
                             F.struct(F.lit("bad_json").alias("reason"),
                                      F.lit(c).alias("json_column"))))
    faults = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (movies.select("id", "source_file", "extracted_at", F.explode(faults).alias("f"))
                  .select("id", "source_file", "extracted_at", "f.reason", "f.json_column"))


def _fails() -> Column:
    """Whether a movie delivery has a quarantine reason."""
    bad = F.col("id").isNull() | (F.col("release_date").isNotNull()
                                   & parse_date("release_date").isNull())
    for c in bronze.MOVIES_JSON_COLUMNS:
        n = cell_element_count(parse_json_array(c, JSON_ELEMENTS[c]))
        bad = bad | (F.col(c).isNotNull() & (F.col(c) != "[]") & (n == 0))
    return bad


def clean_movies_df(movies: DataFrame) -> DataFrame:
    """Movie deliveries with no quarantine reason; these continue to silver."""
    return movies.where(~_fails())


def failing_movies_df(movies: DataFrame) -> DataFrame:
    """Movie deliveries with a quarantine reason, as they came."""
    return movies.where(_fails())


def release_date_rejects_df(movies: DataFrame) -> DataFrame:
    return (movies.where(F.col("release_date").isNotNull() & parse_date("release_date").isNull())
                  .groupBy(F.col("release_date").alias("raw_value"))
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_distinct("id").alias("movies")))


def release_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_date_rejects_df(bronze.bronze_movies(spark, tables_dir))


# --- deliveries ------------------------------------------------------------------

def orphan_movies_and_credits_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Ids delivered in only one feed: one shuffle of (id, side) flags."""
    m = movies.where(F.col("id").isNotNull()).select(
        F.col("id").alias("movie_id"), F.lit(1).alias("m"), F.lit(0).alias("c"))
    c = credits.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.lit(0).alias("m"), F.lit(1).alias("c"))
    flags = m.unionByName(c).groupBy("movie_id").agg(F.max("m").alias("m"), F.max("c").alias("c"))
    return (flags.where(F.col("m") + F.col("c") == 1)
                 .select("movie_id", F.when(F.col("m") == 1, "movies_only")
                                      .otherwise("credits_only").alias("side")))


def orphan_movies_and_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_movies_and_credits_df(bronze.bronze_movies(spark, tables_dir),
                                        bronze.bronze_credits(spark, tables_dir))


def delivery_history_df(movies: DataFrame) -> DataFrame:
    """Deliveries, distinct versions, exact repeats and files per movie.

    Distinct counts group first by (id, row content), which spreads a hot
    movie's rows over many tasks, then by id.
    """
    def row_hash(cols):
        # hashing skips NULLs, so which columns are NULL is hashed with them
        return F.xxhash64(*cols, F.concat(*[F.col(c).isNull().cast("string") for c in cols]))

    content = [c for c in movies.columns if c not in ("source_file", "extracted_at")]
    full = [*content, "source_file", "extracted_at"]
    return (movies.where(F.col("id").isNotNull())
                  .groupBy(F.col("id").alias("movie_id"))
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.count_distinct(row_hash(content)).alias("versions"),
                       F.count_distinct(row_hash(full)).alias("_distinct_rows"),
                       F.count_distinct("source_file").alias("files"),
                       F.min("extracted_at").alias("first_extracted"),
                       F.max("extracted_at").alias("last_extracted"))
                  .select("movie_id", "deliveries", "versions",
                          (F.col("deliveries") - F.col("_distinct_rows")).alias("exact_repeats"),
                          "files", "first_extracted", "last_extracted"))


def delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_history_df(bronze.bronze_movies(spark, tables_dir))


def late_deliveries_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Rows extracted on a UTC day before their file's landing day."""
    def late(df, feed, key):
        day = landing_day(F.col("source_file"))
        extracted = utc_day("extracted_at")
        return (df.select(F.lit(feed).alias("feed"), F.col(key).alias("movie_id"),
                          "source_file", "extracted_at",
                          F.datediff(day, extracted).alias("days_late"))
                  .where(F.col("days_late") >= 1))
    return late(movies, "movies", "id").unionByName(late(credits, "credits", "movie_id"))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_deliveries_df(bronze.bronze_movies(spark, tables_dir),
                              bronze.bronze_credits(spark, tables_dir))


def credit_title_mismatch_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    m = latest_per_key(movies, "id", ["id", "title"]).select(
        F.col("id").alias("movie_id"), F.col("title").alias("movies_title"))
    c = latest_per_key(credits, "movie_id", ["movie_id", "title"]).select(
        "movie_id", F.col("title").alias("credits_title"))
    a, b = F.col("movies_title"), F.col("credits_title")
    folded_equal = F.lower(strip_ws(a)) == F.lower(strip_ws(b))
    return (m.join(c, "movie_id")
             .where(~a.eqNullSafe(b))
             .select("movie_id", "movies_title", "credits_title",
                     F.when(F.coalesce(folded_equal, F.lit(False)), "case_or_space")
                      .otherwise("different").alias("kind")))


def credit_title_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_title_mismatch_df(bronze.bronze_movies(spark, tables_dir),
                                    bronze.bronze_credits(spark, tables_dir))


# --- sentinels, codes, names ----------------------------------------------------------

def sentinel_audit_df(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Sentinel rows split into placeholders and real elements missing the key."""
    parts = []
    for name, spec in CHILD_TABLES.items():
        feed = credits if spec.feed == "credits" else movies
        t = build_child(spec, feed, flag_placeholder=True)
        is_sentinel = F.col(spec.filled) == F.lit(spec.sentinel)
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count(F.when(is_sentinel, 1)).alias("sentinel_rows"),
                           F.count(F.when(F.col(PLACEHOLDER_FLAG), 1)).alias("placeholder_rows"))
                      .select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("real_missing", F.col("sentinel_rows") - F.col("placeholder_rows"))


def sentinel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_audit_df(bronze.bronze_movies(spark, tables_dir),
                             bronze.bronze_credits(spark, tables_dir))


def unknown_codes_df(movies: DataFrame, language_codes: DataFrame,
                     country_codes: DataFrame) -> DataFrame:
    """Codes used by movies that the code lists lack (exact comparison)."""
    langs = F.transform(parse_json_array("spoken_languages", LANGUAGE_ELEMENT),
                        lambda e: e.getField("iso_639_1"))
    countries = F.transform(parse_json_array("production_countries", COUNTRY_ELEMENT),
                            lambda e: e.getField("iso_3166_1"))
    used_lang = movies.select("id", F.explode(F.array_union(
        F.array("original_language"), F.coalesce(langs, F.array().cast("array<string>"))))
        .alias("code")).select(F.lit("language").alias("kind"), "code", "id")
    used_country = movies.select("id", F.explode(countries).alias("code")).select(
        F.lit("country").alias("kind"), "code", "id")
    known = (language_codes.select(F.lit("language").alias("kind"), F.col("iso_639_1").alias("code"))
             .unionByName(country_codes.select(F.lit("country").alias("kind"),
                                               F.col("iso_3166_1").alias("code"))))
    used = used_lang.unionByName(used_country).where(F.col("code").isNotNull())
    return (used.join(known, ["kind", "code"], "left_anti")
                .groupBy("kind", "code")
                .agg(F.count_distinct("id").alias("movies")))


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_codes_df(bronze.bronze_movies(spark, tables_dir),
                            bronze.language_codes(spark, tables_dir),
                            bronze.country_codes(spark, tables_dir))


def person_name_variants_df(credits: DataFrame) -> DataFrame:
    def elements(name):
        return (build_child(CHILD_TABLES[name], credits)
                .where(F.col("id").isNotNull() & F.col("name").isNotNull())
                .select("id", "name"))
    e = elements("cast").unionByName(elements("crew"))
    return (e.groupBy(F.col("id").alias("person_id"))
             .agg(F.count_distinct("name").alias("spellings"),
                  F.count_distinct(F.lower(strip_ws(F.col("name")))).alias("folded_spellings"),
                  F.count(F.lit(1)).alias("credits"))
             .where(F.col("spellings") >= 2))


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_name_variants_df(bronze.bronze_credits(spark, tables_dir))


def movies_surviving_flatten_df(credits: DataFrame) -> DataFrame:
    """Distinct movie_id values (NULL counting as one) in flattened cast and crew."""
    parts = []
    for name in ("cast", "crew"):
        t = build_child(CHILD_TABLES[name], credits)
        parts.append(t.select("movie_id").distinct()
                      .agg(F.count(F.lit(1)).alias("distinct_movies"))
                      .select(F.lit(name).alias("table_name"), "distinct_movies"))
    return parts[0].unionByName(parts[1])


def movies_surviving_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_surviving_flatten_df(bronze.bronze_credits(spark, tables_dir))
