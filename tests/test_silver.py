"""Silver tables: JSON reading rules, placeholders, sentinels, types and plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.plans import silver
from tests.helpers import credit_row, credits_df, movie_row, movies_df


def test_json_cells_follow_reading_rules(spark):
    # made-up cells for the test, some deliberately corrupted
    cells = [
        ('[{"id":1,"name":"a"},{"id":2,"name":"b"}]', [(1, "a"), (2, "b")]),
        ("[]", [(-9999, None)]),
        (None, [(-9999, None)]),
        ("", [(-9999, None)]),
        ("null", [(-9999, None)]),
        ("not json", [(-9999, None)]),
        ('[{"id":1,"name":"a"},{"id":2', [(-9999, None)]),
        ("[null]", [(-9999, None)]),
        ('{"id":7,"name":"solo"}', [(7, "solo")]),
        ('[{"id":"x","name":"a"},{"id":2,"name":"b"}]', [(-9999, "a"), (2, "b")]),
        ('[{"id":3000000000,"name":"a"}]', [(-9999, "a")]),
        ('[{"id":1.5,"name":"a"}]', [(-9999, "a")]),
        ('[{"ID":1,"name":"a"}]', [(-9999, "a")]),
        ('[{"id":1,"name":12}]', [(1, "12")]),
        ("[{'id':1,'name':'a'}]", [(1, "a")]),
        ('[{"name":"a","id":1,"z":9}]', [(1, "a")]),
        ('[{"id":1,"name":"a"},{"id":1,"name":"a"}]', [(1, "a"), (1, "a")]),
        ('[{"id":1,"name":"Espa\\u00f1ol"}]', [(1, "Español")]),
    ]
    rows = [movie_row(i, genres=c) for i, (c, _) in enumerate(cells)]
    out = silver.build_table("genres", movies_df(spark, rows), None).collect()
    got = {}
    for r in out:
        got.setdefault(int(r.movie_id), []).append((r.id, r.name))
    for i, (_, expected) in enumerate(cells):
        assert sorted(got[i], key=repr) == sorted(expected, key=repr), cells[i][0]
    # one row per element, at least one per delivery
    assert len(out) == sum(max(1, len(e)) for _, e in cells)


def test_cast_and_crew_fill_only_credit_id(spark):
    # made-up credits for the test
    cast = ('[{"cast_id":242,"character":"Jake Sully","credit_id":"5602a8a7c3a3685532001c9a",'
            '"gender":2,"id":65731,"name":"Sam Worthington","order":0},'
            '{"cast_id":3,"character":"","gender":1,"name":"No Id","order":1}]')
    crew = ('[{"credit_id":"54491c89c3a3680fb4001cf7","department":"Sound","gender":0,"id":900,'
            '"job":"Sound Designer","name":"Christopher Boyes"},'
            '{"credit_id":"54491cb70e0a267480001bd0","department":"Sound","gender":0,"id":900,'
            '"job":"Supervising Sound Editor","name":"Christopher Boyes"}]')
    df = credits_df(spark, [credit_row(19995, "Avatar", cast, crew), credit_row(5, "Empty", None, "[]")])
    c = silver.build_table("cast", None, df)
    assert c.columns == ["movie_id", "title", "cast_id", "character", "credit_id", "gender", "id", "name"]
    rows = sorted(c.collect(), key=lambda r: (r.movie_id, r.cast_id or 0))
    assert tuple(rows[0]) == ("19995", "Avatar", 3, "", "0000000000", 1, None, "No Id")
    assert tuple(rows[1]) == ("19995", "Avatar", 242, "Jake Sully", "5602a8a7c3a3685532001c9a", 2,
                              65731, "Sam Worthington")
    assert tuple(rows[2]) == ("5", "Empty", None, None, "0000000000", None, None, None)
    k = silver.build_table("crew", None, df)
    assert k.columns == ["movie_id", "title", "credit_id", "department", "gender", "id", "job", "name"]
    jobs = sorted(r.job for r in k.collect() if r.movie_id == "19995")
    assert jobs == ["Sound Designer", "Supervising Sound Editor"]


def test_movies_types_and_strict_dates(spark):
    rows = [
        movie_row(19995, "Avatar", budget=237000000, popularity=150.437577, release_date="2009-12-10",
                  revenue=2787965087, runtime=162.0, status="Released", vote_average=7.2,
                  vote_count=11800),
        movie_row(2, release_date="2009-1-5", runtime=162.7, vote_count=3_000_000_000),
        movie_row(3, release_date="2009-02-30", runtime=float("nan")),
        movie_row(4, release_date="", runtime=-3.9),
        movie_row(None, release_date="04/08/1982", budget=0),
    ]
    m = silver.build_movies(movies_df(spark, rows))
    types = dict(m.dtypes)
    assert types == {"movie_id": "string", "title": "string", "budget": "double",
                     "homepage": "string", "original_language": "string",
                     "original_title": "string", "overview": "string", "popularity": "float",
                     "release_date": "date", "revenue": "double", "runtime": "int",
                     "status": "string", "tagline": "string", "vote_average": "float",
                     "vote_count": "int"}
    got = {r.movie_id: r for r in m.collect()}
    a = got["19995"]
    assert (a.budget, a.release_date, a.revenue, a.runtime, a.vote_count) == (
        2.37e8, dt.date(2009, 12, 10), 2787965087.0, 162, 11800)
    assert abs(a.popularity - 150.43758) < 1e-4
    assert got["2"].release_date is None and got["2"].runtime == 162 and got["2"].vote_count is None
    assert got["3"].release_date is None and got["3"].runtime is None
    assert got["4"].release_date is None and got["4"].runtime == -3
    assert got[None].budget == 0.0 and got[None].release_date is None


def test_child_tables_add_no_shuffle_and_prune_columns(spark, medium_dir):
    tables = silver.silver_views(spark, medium_dir)
    for name, df in tables.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, name
    genres_plan = tables["genres"]._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,genres:string>" in genres_plan


def test_row_count_invariant(spark, medium_dir):
    from marquee.sources import bronze
    from marquee.functions.json import cell_element_count, parse_json_array
    movies = bronze.bronze_movies(spark, medium_dir)
    for name in ("genres", "keywords", "production_companies", "production_countries",
                 "spoken_languages"):
        spec = silver.CHILD_TABLES[name]
        parsed = parse_json_array(name, spec.element)
        expected = movies.select(F.greatest(F.coalesce(F.size(parsed), F.lit(0)), F.lit(1)).alias("n")) \
                         .agg(F.sum("n")).first()[0]
        assert silver.build_table(name, movies, None).count() == expected
        filled = silver.build_table(name, movies, None).where(F.col(spec.filled).isNull()).count()
        assert filled == 0
    del cell_element_count
