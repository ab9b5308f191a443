"""Physical plan shapes that the scale design relies on."""

from __future__ import annotations

from marquee.operators.versions import latest_per_key
from marquee.plans import analytics
from marquee.sources import bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_aggregates_before_the_shuffle(spark, medium_dir):
    credits = bronze.bronze_credits(spark, medium_dir)
    plan = _plan(latest_per_key(credits, "movie_id", ["movie_id", "title"]))
    exchange = plan.index("Exchange")
    partial = plan.index("partial_max")
    # the partial aggregate sits below (is printed after) the exchange
    assert partial > exchange


def test_scans_read_only_needed_columns(spark, medium_dir):
    plan = _plan(analytics.revenue_by_release_period(spark, medium_dir))
    for col in ("release_date:string", "revenue:bigint"):
        assert col in plan
    for col in ("overview", "genres", "keywords", "tagline"):
        assert f"{col}:" not in plan


def test_filters_reach_the_scan(spark, medium_dir):
    plan = _plan(analytics.revenue_by_company(spark, medium_dir))
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_lookups_shuffle_only_the_people_they_need(spark, medium_dir):
    for query in (analytics.top_grossing_for_actor, analytics.crew_career, analytics.costar_pairs):
        lines = _plan(query(spark, medium_dir)).splitlines()
        # the aggregate below an exchange tells what is shuffled
        partial = [x for x in lines if "partial_max(struct(extracted_at" in x and "people" in x]
        assert partial
        assert not any(f"{name}, " in x.split("partial_max")[1] for x in partial for name in ("cast#", "crew#", "title#"))
