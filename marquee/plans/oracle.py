"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes one query's result directly over the landing tables,
registered as views under their own names, with plain SQL and no JSON
parsing. The tests compare the Spark queries with them.
"""

# Typed silver movies over every delivery.
SILVER_MOVIES_SQL = """
SELECT CAST(id AS VARCHAR) AS movie_id, title, CAST(budget AS DOUBLE) AS budget, homepage,
       original_language, original_title, overview, CAST(popularity AS FLOAT) AS popularity,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(release_date AS DATE) END AS release_date,
       CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN isfinite(runtime) THEN TRY_CAST(trunc(runtime) AS INTEGER) END AS runtime,
       status, tagline, CAST(vote_average AS FLOAT) AS vote_average,
       TRY_CAST(vote_count AS INTEGER) AS vote_count
FROM bronze_movies
"""

# The newest delivery of every movie, typed as silver movies.
_CURRENT_MOVIES = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, source_file DESC) AS rn
  FROM bronze_movies WHERE id IS NOT NULL
), current AS (
  SELECT CAST(id AS VARCHAR) AS movie_id, title, original_language,
         CAST(revenue AS DOUBLE) AS revenue, CAST(budget AS DOUBLE) AS budget,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(release_date AS DATE) END AS release_date,
         CAST(vote_average AS FLOAT) AS vote_average,
         TRY_CAST(vote_count AS INTEGER) AS vote_count
  FROM ranked WHERE rn = 1
)
"""

# Movies, total and mean revenue per release year and month of current movies.
REVENUE_BY_RELEASE_PERIOD_SQL = _CURRENT_MOVIES + """
SELECT CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month,
       COUNT(*) AS movies, SUM(revenue) AS total_revenue, AVG(revenue) AS mean_revenue
FROM current WHERE release_date IS NOT NULL
GROUP BY ALL
"""

# Revenue per original language of current movies, with the English name.
REVENUE_BY_LANGUAGE_SQL = _CURRENT_MOVIES + """
SELECT c.original_language, l.english_name, c.movies, c.total_revenue, c.mean_revenue
FROM (SELECT original_language, COUNT(*) AS movies, SUM(revenue) AS total_revenue,
             AVG(revenue) AS mean_revenue
      FROM current GROUP BY original_language) c
LEFT JOIN language_codes l ON l.iso_639_1 = c.original_language
"""

# Release-date texts that do not parse as strict dates.
RELEASE_DATE_REJECTS_SQL = """
SELECT release_date AS raw_value, COUNT(*) AS row_count, COUNT(DISTINCT id) AS movies
FROM bronze_movies
WHERE release_date IS NOT NULL
  AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR TRY_CAST(release_date AS DATE) IS NULL)
GROUP BY release_date
"""

# Movie ids found in exactly one of the two feeds.
ORPHAN_MOVIES_AND_CREDITS_SQL = """
WITH m AS (SELECT DISTINCT id AS movie_id FROM bronze_movies WHERE id IS NOT NULL),
     c AS (SELECT DISTINCT movie_id FROM bronze_credits WHERE movie_id IS NOT NULL)
SELECT movie_id, 'movies_only' AS side FROM m WHERE movie_id NOT IN (SELECT movie_id FROM c)
UNION ALL
SELECT movie_id, 'credits_only' AS side FROM c WHERE movie_id NOT IN (SELECT movie_id FROM m)
"""

# Rows extracted on a UTC day before their file's landing day.
LATE_DELIVERIES_SQL = """
WITH rows AS (
  SELECT 'movies' AS feed, id AS movie_id, source_file, extracted_at FROM bronze_movies
  UNION ALL
  SELECT 'credits', movie_id, source_file, extracted_at FROM bronze_credits
), dated AS (
  SELECT *, TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
         CAST(CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE) AS ex_day
  FROM rows
)
SELECT feed, movie_id, source_file, CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at,
       CAST(day - ex_day AS INTEGER) AS days_late
FROM dated WHERE day IS NOT NULL AND day - ex_day >= 1
"""

# Movies whose current credits title differs from the current movies title.
CREDIT_TITLE_MISMATCH_SQL = """
WITH m AS (
  SELECT id AS movie_id, title AS movies_title FROM (
    SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC,
           source_file DESC, title DESC NULLS LAST) AS rn
    FROM bronze_movies WHERE id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT movie_id, title AS credits_title FROM (
    SELECT movie_id, title, row_number() OVER (PARTITION BY movie_id ORDER BY extracted_at DESC,
           source_file DESC, title DESC NULLS LAST) AS rn
    FROM bronze_credits WHERE movie_id IS NOT NULL) WHERE rn = 1
)
SELECT m.movie_id, movies_title, credits_title,
       CASE WHEN lower(regexp_replace(movies_title, '^\\s+|\\s+$', '', 'g'))
               = lower(regexp_replace(credits_title, '^\\s+|\\s+$', '', 'g'))
            THEN 'case_or_space' ELSE 'different' END AS kind
FROM m JOIN c USING (movie_id)
WHERE movies_title IS DISTINCT FROM credits_title
"""

# Top 250 current movies by vote-count-weighted rating.
WEIGHTED_RATING_RANKING_SQL = _CURRENT_MOVIES + """
, voted AS (SELECT * FROM current WHERE vote_count > 0),
stats AS (SELECT AVG(CAST(vote_average AS DOUBLE)) AS c,
                 quantile_disc(vote_count, 0.9) AS m FROM voted),
scored AS (
  SELECT movie_id, title, vote_count, vote_average,
         vote_count / (vote_count + m) * CAST(vote_average AS DOUBLE) + m / (vote_count + m) * c AS score
  FROM voted, stats WHERE vote_count >= m
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, vote_count, vote_average, score
FROM scored ORDER BY score DESC, movie_id LIMIT 250
"""

# Deliveries, versions, repeats and files per movie id.
DELIVERY_HISTORY_SQL = """
WITH v AS (
  SELECT id, COUNT(*) AS n FROM (
    SELECT DISTINCT id, title, budget, homepage, original_language, original_title, overview,
           popularity, release_date, revenue, runtime, status, tagline, vote_average, vote_count,
           genres, keywords, production_companies, production_countries, spoken_languages
    FROM bronze_movies WHERE id IS NOT NULL) GROUP BY id
), d AS (
  SELECT id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM bronze_movies WHERE id IS NOT NULL)
  GROUP BY id
)
SELECT b.id AS movie_id, COUNT(*) AS deliveries, any_value(v.n) AS versions,
       COUNT(*) - any_value(d.n) AS exact_repeats, COUNT(DISTINCT source_file) AS files,
       CAST(min(extracted_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_extracted,
       CAST(max(extracted_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_extracted
FROM bronze_movies b JOIN v ON v.id = b.id JOIN d ON d.id = b.id
GROUP BY b.id
"""

# The newest version of every movie, typed as silver movies, with extracted_at.
# Exact ties on (extracted_at, source_file) are broken by the typed columns in
# order, greatest first with NULL lowest, which makes the choice deterministic.
CURRENT_MOVIES_SQL = """
WITH typed AS (
  SELECT CAST(id AS VARCHAR) AS movie_id, title, CAST(budget AS DOUBLE) AS budget, homepage,
         original_language, original_title, overview, CAST(popularity AS FLOAT) AS popularity,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(release_date AS DATE) END AS release_date,
         CAST(revenue AS DOUBLE) AS revenue,
         CASE WHEN isfinite(runtime) THEN TRY_CAST(trunc(runtime) AS INTEGER) END AS runtime,
         status, tagline, CAST(vote_average AS FLOAT) AS vote_average,
         TRY_CAST(vote_count AS INTEGER) AS vote_count,
         CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at, source_file
  FROM bronze_movies WHERE id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY extracted_at DESC, source_file DESC,
           title DESC NULLS LAST, budget DESC NULLS LAST, homepage DESC NULLS LAST,
           original_language DESC NULLS LAST, original_title DESC NULLS LAST,
           overview DESC NULLS LAST, popularity DESC NULLS LAST, release_date DESC NULLS LAST,
           revenue DESC NULLS LAST, runtime DESC NULLS LAST, status DESC NULLS LAST,
           tagline DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) AS rn
  FROM typed
)
SELECT movie_id, title, budget, homepage, original_language, original_title, overview, popularity,
       release_date, revenue, runtime, status, tagline, vote_average, vote_count, extracted_at
FROM ranked WHERE rn = 1
"""

# Flattening keeps a row for every credits delivery, so each flattened table
# holds exactly the distinct movie ids of the credits feed (NULL as one value).
MOVIES_SURVIVING_FLATTEN_SQL = """
SELECT t.table_name,
       (SELECT COUNT(*) FROM (SELECT DISTINCT CAST(movie_id AS VARCHAR) FROM bronze_credits)) AS distinct_movies
FROM (VALUES ('cast'), ('crew')) AS t(table_name)
"""

# Titles shared by several current movies after folding case and spacing.
SHARED_TITLES_SQL = _CURRENT_MOVIES + """
, keyed AS (
  SELECT movie_id, release_date, trim(regexp_replace(lower(title), '\\s+', ' ', 'g')) AS title_key
  FROM current WHERE title IS NOT NULL
)
SELECT title_key, COUNT(DISTINCT movie_id) AS movies, min(release_date) AS first_release,
       max(release_date) AS last_release
FROM keyed GROUP BY title_key HAVING COUNT(DISTINCT movie_id) >= 2
"""

# Movie versions that land after an earlier-landed file (by landing day, then
# file name) held a strictly newer version of the same movie.
LATE_ROW_REPORT_SQL = """
WITH rows AS (
  SELECT id, source_file, CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at,
         coalesce(TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE),
                  DATE '9999-12-31') AS day
  FROM bronze_movies WHERE id IS NOT NULL
), files AS (
  SELECT id, day, source_file, max(extracted_at) AS fmax FROM rows GROUP BY ALL
), prior AS (
  SELECT id, day, source_file,
         max(fmax) OVER (PARTITION BY id ORDER BY day, source_file
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM files
)
SELECT r.id AS movie_id, r.source_file, r.extracted_at, p.newest_seen
FROM rows r JOIN prior p USING (id, day, source_file)
WHERE r.extracted_at < p.newest_seen
"""

# Movie rows per UTC extraction day, with rows more than 10 days older than
# the newest row of all earlier-landed files counted apart as too late.
DAILY_ARRIVALS_SQL = """
WITH rows AS (
  SELECT id, source_file, CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at,
         coalesce(TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE),
                  DATE '9999-12-31') AS day
  FROM bronze_movies
), files AS (
  SELECT day, source_file, max(extracted_at) AS fmax FROM rows GROUP BY ALL
), prior AS (
  SELECT day, source_file,
         max(fmax) OVER (ORDER BY day, source_file
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM files
), marked AS (
  SELECT r.*, coalesce(r.extracted_at < p.seen - INTERVAL 10 DAY, false) AS too_late
  FROM rows r JOIN prior p USING (day, source_file)
)
SELECT CAST(extracted_at AS DATE) AS arrival_day,
       count(*) FILTER (WHERE NOT too_late) AS row_count,
       count(DISTINCT id) FILTER (WHERE NOT too_late) AS movies,
       count(*) FILTER (WHERE too_late) AS late_dropped
FROM marked GROUP BY ALL
"""
