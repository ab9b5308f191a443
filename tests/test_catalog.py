"""Tables and documents of newest deliveries, the people index, medians and release
competition, against plain Python on made-up rows with odd cells and repeats."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from collections import Counter, defaultdict

import pytest

from marquee.operators.distribution import counted_values, exact_median
from marquee.plans import analytics, catalog, people_index
from marquee.plans.current import current_movie_facts
from marquee.sources import bronze, storage
from tests.helpers import TS, as_set, credit_row, credits_df, movie_row, movies_df

NEW = TS + dt.timedelta(days=1)


def cell(*names, **more):
    return json.dumps([{"id": k, "name": n, **{f: v[k] for f, v in more.items()}} for k, n in enumerate(names)])


def test_catalog_holds_newest_facts_once(spark, scratch):
    movies = [movie_row(1, "old", genres=cell("Old")), movie_row(1, "new", genres=cell("B", "A") + " ", extracted_at=NEW),
              movie_row(1, "new", genres=cell("B", "A") + " ", extracted_at=NEW), movie_row(2, genres='[{"id": null, "name": null}]'),
              movie_row(3, genres='[{"id": 4, "name": "C"}, {"id": 4, "name": "C"}, {"id": null, "name": "D"}]'), movie_row(None)]
    credits = [credit_row(9, cast=cell("P", credit_id=["c1"])), credit_row(1, cast="[]")]
    catalog.publish_catalog(movies_df(spark, movies), credits_df(spark, credits), scratch)
    tables = catalog.catalog_tables(spark, scratch)
    assert sorted((r.movie_id, r.title) for r in tables["movies"].collect()) == [("1", "new"), ("2", "T"), ("3", "T")]
    assert as_set(tables["genres"].collect()) == as_set([("1", 0, "B"), ("1", 1, "A"), ("3", 4, "C"), ("3", -9999, "D")])
    assert [(r.movie_id, r.name) for r in tables["cast"].collect()] == [("9", "P")]
    assert tables["keywords"].count() == 0
    joined = catalog.query_catalog(spark, scratch, "SELECT count(*) n FROM movies JOIN genres USING (movie_id)")
    assert joined.first().n == 4


def test_documents(spark, small_dir):
    cast = json.dumps([{"name": "Last"}, {"name": "B", "order": 1}, {"name": "A", "order": 1}, {"name": None, "order": 0},
                       {"name": "First", "order": 0}, {"name": "A", "order": 0}, {"name": "Last", "order": 7}])
    crew = cell("Z", "Y", "Z", "X", job=["Director", "Director", "Director", "director"])
    movies = [movie_row(1, "One", genres=cell("b", "É", "a", "b"), overview="x", revenue=5, release_date="2020-01-02"), movie_row(2, None, genres="{"), movie_row(None)]
    credits = [credit_row(1, cast=cast, crew=crew, extracted_at=NEW), credit_row(1, cast=cell("Older")), credit_row(7)]
    got = {r.movie_id: r for r in catalog.movie_documents_df(movies_df(spark, movies), credits_df(spark, credits)).collect()}
    assert set(got) == {"1", "2"}
    assert tuple(got["1"]) == ("1", "One", "x", dt.date(2020, 1, 2), 5.0, ["a", "b", "É"], [], [], ["Y", "Z"], ["First", "A", "B", "Last"])
    assert tuple(got["2"])[5:] == ([], [], [], [], [])
    stored = catalog.movie_documents(spark, small_dir)
    assert stored.count() == bronze.bronze_movies(spark, small_dir).where("id is not null").select("id").distinct().count()


def test_people_index_grows_by_new_files_only(spark, scratch):
    files = {}
    for day, names in {"1": [" Ana Ñu ", "ana ñu", None, "Bo"], "2": ["ANA ÑU", "  "], "3": ["Bo"]}.items():
        path = f"{scratch}/landed/dt=2024-05-0{day}"
        files[day] = path
        credits_df(spark, [credit_row(int(day), cast=cell(*names), crew=cell("Bo"), source_file=path)]).write.parquet(path)

    def landed(*days):
        return spark.read.schema(bronze.CREDITS_SCHEMA).parquet(*(files[d] for d in days))

    root = f"{scratch}/index"
    assert people_index.index_people(spark, landed("1", "2"), root)
    assert people_index.index_people(spark, landed("1", "2"), root) is None
    assert people_index.index_people(spark, landed("1", "2", "3"), root)
    got = {tuple(r)[:4] for r in people_index.people_index(spark, root).collect()}
    assert got == {("ana ñu", "cast", files["1"], 2), ("ana ñu", "cast", files["2"], 1), ("", "cast", files["2"], 1),
                   ("bo", "cast", files["1"], 1), ("bo", "cast", files["3"], 1), *(("bo", "crew", f, 1) for f in files.values())}
    assert set(people_index.files_naming(spark, root, " ANA ñu")) == {files["1"], files["2"]}
    rows = people_index.credits_naming(spark, root, "Ana Ñu")
    assert sorted(r.name.strip() for r in rows.collect()) == ["ANA ÑU", "Ana Ñu", "ana ñu"]
    assert not any("2024-05-03" in f for f in rows.inputFiles())  # the third file isn't read
    assert people_index.credits_naming(spark, root, "nobody").count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_medians_equal_sorting(spark, partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aab") if k % 9 else None, rng.choice([None, 0.0, rng.randrange(30) * 1.5])) for k in range(900)] + [("c", None), ("d", 4.0)]
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_median(counted_values(df, ["g"], "v", partitions), ["g"], "v").collect()
    assert {r.g: r.median for r in got} == {g: statistics.median(v) for g, v in groups.items()}


def test_revenue_by_year_or_month(spark):
    rows = [(1, "2020-03-01", 5), (2, "2020-04-30", None), (3, "2021-03-31", 7), (4, "2021-3-1", 100), (5, None, 100), (6, "1999-12-31", None)]
    out = analytics.revenue_by_year_or_month_df(movies_df(spark, [movie_row(i, release_date=d, revenue=r) for i, d, r in rows])).collect()
    assert as_set(out) == as_set([("year", 2020, 2, 5.0, 5.0), ("year", 2021, 1, 7.0, 7.0), ("year", 1999, 1, None, None),
                                  ("month", 3, 2, 12.0, 6.0), ("month", 4, 1, None, None), ("month", 12, 1, None, None)])


def test_release_competition_equals_comparing_all_pairs(spark, medium_dir):
    movies = bronze.bronze_movies(spark, medium_dir)
    facts = {r.movie_id: r for r in current_movie_facts(movies, ["movie_id", "release_date", "budget"]).collect() if r.release_date}
    genres = defaultdict(set)
    for r in analytics.current_child(movies, "genres").where("name is not null").collect():
        genres[r.movie_id].add(r.name)
    got = analytics.release_competition_df(movies, 30).collect()
    assert len(got) == len(facts) and Counter(r.rivals > 0 for r in got)[True] > 20
    for r in got:
        rivals = [m for m, f in facts.items() if m != r.movie_id and abs((f.release_date - r.release_date).days) <= 30 and genres[m] & genres[r.movie_id]]
        assert (r.rivals, r.rival_budget) == (len(rivals), sum(facts[m].budget or 0 for m in rivals)), r.movie_id


def test_published_catalog_of_the_landing_tables(spark, small_dir):
    counts = {r.table_name: r for r in catalog.curated_catalog(spark, small_dir).collect()}
    assert len(counts) == 8 and counts["movies"].row_count == counts["movies"].movie_count
    assert storage.current_publication(spark, small_dir) is None
