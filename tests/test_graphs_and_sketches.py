"""Graph and sketch queries against brute-force computations on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.graph import pagerank
from marquee.plans import approx
from marquee.sources import bronze


def _neighbours(by_movie):
    nb = defaultdict(set)
    for people in by_movie.values():
        for p in people:
            nb[p] |= people - {p}
    return nb


def test_pagerank_does_not_list_the_links_of_a_large_group(spark):
    # 30,000 people share one group, which makes 450 million links
    members = spark.range(30_000).selectExpr("id AS v", "0 AS g").unionByName(
        spark.createDataFrame([(0, 1), (1, 1), (30_000, 1), (30_001, 2)], "v long, g int"))
    got = {r.v: r.rank for r in pagerank(members, "v", "g").collect()}
    assert len(got) == 30_002 and abs(sum(got.values()) - 1) < 1e-9
    assert abs(got[0] - got[1]) < 1e-12 and got[0] > got[2] > got[30_001]


def test_distinct_people_by_department(spark, medium_dir):
    from marquee.plans.silver import CHILD_TABLES, build_child
    crew = build_child(CHILD_TABLES["crew"], bronze.bronze_credits(spark, medium_dir))
    exact = {r.department: r.n for r in crew.where(F.col("id").isNotNull() & F.col("department").isNotNull())
             .groupBy("department").agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.department: r.approx_people
           for r in approx.approx_distinct_people_by_department(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for d, true in exact.items():
        if true < 100:
            assert got[d] == true
        else:
            assert abs(got[d] - true) <= 0.05 * true


def test_revenue_quartiles_are_within_rank_bounds(spark, medium_dir):
    from marquee.plans.current import current_child, current_movie_facts
    movies = bronze.bronze_movies(spark, medium_dir)
    g = (current_child(movies, "genres").where(F.col("name").isNotNull())
         .select("movie_id", F.col("name").alias("genre_name")).distinct())
    facts = current_movie_facts(movies, ["movie_id", "revenue"]).where(F.col("revenue") > 0)
    values = defaultdict(list)
    for r in g.join(facts, "movie_id").collect():
        values[r.genre_name].append(r.revenue)
    for r in approx.approx_revenue_quantiles_by_genre(spark, medium_dir).collect():
        vals = sorted(values[r.genre_name])
        assert r.movies == len(vals)
        n = len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            slack = max(1, 0.01 * n)
            assert any(abs(k - target) <= slack for k in ranks)


def test_heavy_hitters_bounds(spark, medium_dir):
    from marquee.plans.silver import CHILD_TABLES, build_child
    k = build_child(CHILD_TABLES["keywords"], bronze.bronze_movies(spark, medium_dir)).where(
        F.col("name").isNotNull())
    counts = {r.name: r["count"] for r in k.groupBy("name").count().collect()}
    n = sum(counts.values())
    got = {r.keyword: r.approx_count for r in approx.keyword_heavy_hitters(spark, medium_dir).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0009 * n:
            assert word not in got
    for word, a in got.items():
        assert counts[word] - 0.0001 * n <= a <= counts[word]


def test_sample_is_reproducible_and_balanced(spark, medium_dir):
    a = approx.stratified_movie_sample(spark, medium_dir, 0.3, seed=7)
    b = approx.stratified_movie_sample(spark, medium_dir, 0.3, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    from marquee.plans.current import current_movie_facts
    facts = current_movie_facts(bronze.bronze_movies(spark, medium_dir),
                                ["movie_id", "original_language"])
    sizes = {r.original_language: r["count"] for r in facts.groupBy("original_language").count().collect()}
    kept = {r.original_language: r["count"] for r in a.groupBy("original_language").count().collect()}
    f = 0.3
    for lang, n in sizes.items():
        k = kept.get(lang, 0)
        assert abs(k - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_communities_run_until_labels_settle(spark):
    """Labels travel along chains of people who share films two by two, longer than a few steps reach."""
    from marquee.operators.graph import label_propagation
    rows = [(p, f"{c}-{g}") for c in range(3) for g in range(40) for p in (1000 * c + g, 1000 * c + g + 1)]
    df = spark.createDataFrame(rows, "vertex long, group string")
    found = {r.vertex: r.community for r in label_propagation(df).collect()}
    again = {r.vertex: r.community for r in label_propagation(df.repartition(5)).collect()}
    assert len(found) == 123 and found == again
    assert all(found[v] // 1000 == v // 1000 for v in found)  # no label crosses to another chain
