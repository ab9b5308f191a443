"""Input that is easy to get wrong: time zones, odd CSV records, stopped writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import component_labels
from marquee.plans import analytics, quality, silver
from marquee.sources import storage
from tests.helpers import credits_df, movie_row, movies_df


def test_late_days_are_utc_days_in_any_session(spark):
    at = dt.datetime(2024, 5, 1, 2, tzinfo=dt.timezone.utc)
    rows = movies_df(spark, [movie_row(1, extracted_at=at)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert quality.late_deliveries_df(rows, credits_df(spark, [])).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_files_appear_whole_and_once(spark, scratch):
    path = f"{scratch}/made/one.json"
    storage.write_text(spark, path, "first")
    with pytest.raises(Exception, match="exist"):
        storage.write_text(spark, path, "second")
    assert storage.read_text(spark, path) == "first"
    storage.write_text(spark, path, "third", overwrite=True)
    assert storage.read_text(spark, path) == "third"


def test_long_chains_are_one_component(spark):
    links = spark.range(3000).select(F.explode(F.array("id", F.col("id") + 1)).alias("vertex"), F.col("id").alias("group"))
    assert [tuple(r) for r in component_labels(links).groupBy("component").count().collect()] == [(0, 3001)]


def test_sql_totals_equal_the_genre_report(spark, medium_dir):
    got = {r.genre: r.total_revenue for r in silver.sql_over_silver(spark, medium_dir).collect()}
    report = analytics.revenue_by_genre(spark, medium_dir)
    name, total = (next(c for c in report.columns if w in c) for w in ("name", "total"))
    want = {r[0]: r[1] for r in report.groupBy(name).agg(F.sum(total)).collect()}
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if k is not None and v}
