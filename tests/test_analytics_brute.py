"""Analytic queries against pandas recomputations over the same current rows.

Current movies and current child tables come from the (separately tested)
current-version helpers; pandas then recomputes each answer from scratch.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from marquee.plans import analytics, quality
from marquee.plans.current import current_child, current_credits_child, current_movie_facts
from marquee.sources import bronze

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def world(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    movies = bronze.bronze_movies(spark, folder)
    credits = bronze.bronze_credits(spark, folder)
    cols = ["movie_id", "title", "original_title", "budget", "revenue", "release_date",
            "original_language", "vote_count", "vote_average"]
    w = {
        "dir": folder,
        "movies": current_movie_facts(movies, cols).toPandas(),
        "genres": current_child(movies, "genres").toPandas(),
        "companies": current_child(movies, "production_companies").toPandas(),
        "countries": current_child(movies, "production_countries").toPandas(),
        "keywords": current_child(movies, "keywords").toPandas(),
        "cast": current_credits_child(credits, "cast", extra_fields=("order",)).toPandas(),
        "crew": current_credits_child(credits, "crew").toPandas(),
    }
    return w


def _rows(df):
    return df.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a))
    return a == b


def _same(got: pd.DataFrame, expected: pd.DataFrame, key):
    assert len(got) == len(expected)
    g = got.set_index(key).sort_index()
    e = expected.set_index(key).sort_index()
    assert list(g.index) == list(e.index)
    for c in e.columns:
        for a, b in zip(g[c].tolist(), e[c].tolist()):
            a = None if a is pd.NA or a is pd.NaT else a
            b = None if b is pd.NA or b is pd.NaT else b
            assert _close(a, b), (c, a, b)


def _genre_movies(w):
    g = w["genres"]
    return g[g["name"].notna()][["movie_id", "id", "name"]].drop_duplicates()


def test_revenue_by_genre(spark, world):
    gm = _genre_movies(world).merge(world["movies"][["movie_id", "revenue"]], on="movie_id")
    exp = (gm.groupby(["id", "name"], dropna=False)
             .agg(movies=("movie_id", "size"), total_revenue=("revenue", "sum"),
                  mean_revenue=("revenue", "mean"), median_revenue=("revenue", "median"))
             .reset_index().rename(columns={"id": "genre_id", "name": "genre_name"}))
    exp.loc[gm.groupby(["id", "name"])["revenue"].count().values == 0, "total_revenue"] = None
    got = _rows(analytics.revenue_by_genre(spark, world["dir"]))
    _same(got, exp, ["genre_id", "genre_name"])


def test_top_grossing_per_actor(spark, world):
    c = world["cast"]
    people = c[c["id"].notna()][["movie_id", "id"]].drop_duplicates()
    j = people.merge(world["movies"][["movie_id", "title", "revenue"]], on="movie_id")
    films = j.groupby("id").size()
    best = (j[j["revenue"].notna()].sort_values(["revenue", "movie_id"], ascending=[False, True])
             .groupby("id").head(1).set_index("id"))
    exp = pd.DataFrame({"person_id": best.index.astype(int), "movie_id": best["movie_id"].values,
                        "title": best["title"].values, "revenue": best["revenue"].values,
                        "films": films.loc[best.index].values})
    got = _rows(analytics.top_grossing_per_actor(spark, world["dir"]))
    _same(got, exp, ["person_id"])


def test_top_grossing_for_actor(spark, world):
    c = world["cast"]
    name = analytics.DEFAULT_ACTOR
    hits = c[c["name"].fillna("").str.strip().str.lower() == name.lower()]["movie_id"].unique()
    m = world["movies"]
    exp = (m[m["movie_id"].isin(hits)].sort_values(["revenue", "movie_id"], ascending=[False, True],
                                                   na_position="last").head(3))
    got = _rows(analytics.top_grossing_for_actor(spark, world["dir"], k=3))
    assert got["movie_id"].tolist() == exp["movie_id"].tolist()


def test_director_crew_overlap(spark, world):
    crew = world["crew"]
    crew = crew[crew["id"].notna()]
    d = crew[crew["job"] == "Director"][["movie_id", "id"]].drop_duplicates().rename(columns={"id": "d"})
    p = crew[["movie_id", "id"]].drop_duplicates().rename(columns={"id": "p"})
    j = d.merge(p, on="movie_id")
    j = j[j["d"] != j["p"]]
    films = d.groupby("d").size()
    exp = j.groupby(["d", "p"]).size().reset_index(name="films_together")
    exp["director_films"] = films.loc[exp["d"]].values
    exp["share"] = exp["films_together"] / exp["director_films"]
    exp = exp.rename(columns={"d": "director_id", "p": "crew_id"})
    got = _rows(analytics.director_crew_overlap(spark, world["dir"]))
    _same(got, exp, ["director_id", "crew_id"])


def test_costar_and_director_actor_pairs(spark, world):
    c = world["cast"]
    people = c[c["id"].notna()][["movie_id", "id"]].drop_duplicates()
    j = people.merge(people, on="movie_id")
    j = j[j["id_x"] < j["id_y"]]
    exp = j.groupby(["id_x", "id_y"]).size().reset_index(name="shared_movies")
    exp = exp[exp["shared_movies"] >= 2].rename(columns={"id_x": "person_a", "id_y": "person_b"})
    got = _rows(analytics.costar_pairs(spark, world["dir"]))
    _same(got, exp, ["person_a", "person_b"])

    crew = world["crew"]
    d = crew[(crew["job"] == "Director") & crew["id"].notna()][["movie_id", "id"]].drop_duplicates()
    films = d.groupby("id").size()
    j = d.merge(people, on="movie_id", suffixes=("_d", "_a"))
    j = j[j["id_d"] != j["id_a"]]
    exp = j.groupby(["id_d", "id_a"]).size().reset_index(name="movies_together")
    exp = exp[exp["movies_together"] >= 2]
    exp["director_films"] = films.loc[exp["id_d"]].values
    exp = exp.rename(columns={"id_d": "director_id", "id_a": "actor_id"})
    got = _rows(analytics.director_actor_pairs(spark, world["dir"]))
    _same(got, exp, ["director_id", "actor_id"])


def test_revenue_by_company(spark, world):
    comp = world["companies"]
    comp = comp[comp["id"] != -9999]
    pairs = comp[["id", "movie_id"]].drop_duplicates().merge(world["movies"][["movie_id", "revenue"]],
                                                            on="movie_id")
    tot = pairs.groupby("id").agg(movies=("movie_id", "size"), total_revenue=("revenue", "sum"),
                                  mean_revenue=("revenue", "mean"))
    tot.loc[pairs.groupby("id")["revenue"].count() == 0, "total_revenue"] = None
    names = (comp[comp["name"].notna()][["id", "name", "movie_id"]].drop_duplicates()
             .groupby(["id", "name"]).size().reset_index(name="n")
             .sort_values(["id", "n", "name"], ascending=[True, False, True])
             .groupby("id").head(1).set_index("id")["name"])
    tot["company_name"] = names.reindex(tot.index)
    totals = sorted(set(tot["total_revenue"].dropna()), reverse=True)
    rank = {v: i + 1 for i, v in enumerate(totals)}
    tot["revenue_rank"] = [rank.get(v, len(totals) + 1) if not pd.isna(v) else len(totals) + 1
                           for v in tot["total_revenue"]]
    exp = tot.reset_index().rename(columns={"id": "company_id"})
    got = _rows(analytics.revenue_by_company(spark, world["dir"]))
    _same(got, exp[["company_id", "company_name", "movies", "total_revenue", "mean_revenue",
                    "revenue_rank"]], ["company_id"])


def test_genre_pairs_and_roi(spark, world):
    gm = _genre_movies(world)[["movie_id", "name"]].drop_duplicates()
    m = world["movies"]
    j = gm.merge(gm, on="movie_id")
    j = j[j["name_x"] < j["name_y"]].merge(m[["movie_id", "revenue"]], on="movie_id")
    exp = (j.groupby(["name_x", "name_y"]).agg(movies=("movie_id", "size"),
                                               mean_revenue=("revenue", "mean"))
            .reset_index().rename(columns={"name_x": "genre_a", "name_y": "genre_b"}))
    _same(_rows(analytics.genre_pair_cooccurrence(spark, world["dir"])), exp, ["genre_a", "genre_b"])

    ok = m[(m["budget"] > 0) & (m["revenue"] > 0) & m["release_date"].notna()].copy()
    ok["release_year"] = [d.year for d in ok["release_date"]]
    j = gm.merge(ok, on="movie_id")
    exp = (j.groupby(["name", "release_year"]).agg(movies=("movie_id", "size"),
                                                   total_budget=("budget", "sum"),
                                                   total_revenue=("revenue", "sum"))
            .reset_index().rename(columns={"name": "genre_name"}))
    exp["roi"] = exp["total_revenue"] / exp["total_budget"]
    _same(_rows(analytics.roi_by_genre_year(spark, world["dir"])), exp, ["genre_name", "release_year"])


def test_rolling_release_counts(spark, world):
    gm = _genre_movies(world)[["movie_id", "name"]].drop_duplicates()
    m = world["movies"]
    dated = m[m["release_date"].notna()].copy()
    dated["y"] = [d.year for d in dated["release_date"]]
    counts = gm.merge(dated, on="movie_id").groupby(["name", "y"]).size()
    rows = []
    for (g, y), n in counts.items():
        window = sum(counts.get((g, yy), 0) for yy in (y - 2, y - 1, y))
        rows.append((g, y, n, window / 3.0))
    exp = pd.DataFrame(rows, columns=["genre_name", "release_year", "movies", "moving_avg"])
    _same(_rows(analytics.rolling_release_counts(spark, world["dir"])), exp,
          ["genre_name", "release_year"])


def test_keyword_trends(spark, world):
    k = world["keywords"]
    k = k[k["name"].notna()][["movie_id", "name"]].drop_duplicates()
    m = world["movies"]
    dated = m[m["release_date"].notna()].copy()
    dated["release_year"] = [d.year for d in dated["release_date"]]
    c = k.merge(dated, on="movie_id").groupby(["release_year", "name"]).size().reset_index(name="movies")
    c = c.sort_values(["release_year", "movies", "name"], ascending=[True, False, True])
    c["rank"] = c.groupby("release_year").cumcount() + 1
    exp = c[c["rank"] <= 10].rename(columns={"name": "keyword"})
    _same(_rows(analytics.keyword_trends_by_year(spark, world["dir"])),
          exp[["release_year", "rank", "keyword", "movies"]], ["release_year", "rank"])


def test_crew_size_gender_and_careers(spark, world):
    crew = world["crew"]
    m = world["movies"]
    c = crew[crew["department"].notna()]
    sizes = c.groupby(["movie_id", "department"]).agg(people=("id", "nunique"),
                                                       credits=("id", "size")).reset_index()
    exp = sizes.merge(m[["movie_id", "budget", "revenue"]], on="movie_id")
    _same(_rows(analytics.crew_size_vs_revenue(spark, world["dir"])), exp, ["movie_id", "department"])

    units = (crew[crew["id"].notna() & crew["department"].notna()]
             .groupby(["department", "movie_id", "id"])["gender"].max().reset_index())
    dated = m[m["release_date"].notna()].copy()
    dated["release_year"] = [d.year for d in dated["release_date"]]
    j = units.merge(dated[["movie_id", "release_year"]], on="movie_id")
    rows = []
    for (dep, y), grp in j.groupby(["department", "release_year"]):
        women = int((grp["gender"] == 1).sum())
        men = int((grp["gender"] == 2).sum())
        rows.append((dep, y, len(grp), women, men, len(grp) - women - men,
                     women / (women + men) if women + men else None))
    exp = pd.DataFrame(rows, columns=["department", "release_year", "people", "women", "men",
                                      "unknown", "female_share"])
    _same(_rows(analytics.gender_share_by_department_year(spark, world["dir"])), exp,
          ["department", "release_year"])

    cast = world["cast"]
    a = cast[cast["id"].notna()][["id", "movie_id"]].assign(k="cast", department=None)
    b = crew[crew["id"].notna()][["id", "movie_id", "department"]].assign(k="crew")
    allc = pd.concat([a, b])
    years = m[["movie_id", "release_date"]].copy()
    years["y"] = [d.year if d is not None and not pd.isna(d) else None for d in years["release_date"]]
    rows = []
    for pid, grp in allc.groupby("id"):
        mv = set(grp["movie_id"])
        ys = [y for y in years[years["movie_id"].isin(mv)]["y"] if y is not None and not pd.isna(y)]
        rows.append((int(pid), len(mv), grp[grp["k"] == "cast"]["movie_id"].nunique(),
                     grp[grp["k"] == "crew"]["movie_id"].nunique(),
                     min(ys) if ys else None, max(ys) if ys else None,
                     grp["department"].dropna().nunique()))
    exp = pd.DataFrame(rows, columns=["person_id", "movies", "cast_movies", "crew_movies",
                                      "first_year", "last_year", "departments"])
    _same(_rows(analytics.person_career_span(spark, world["dir"])), exp, ["person_id"])


def test_crew_career_and_filmography(spark, world):
    crew = world["crew"]
    m = world["movies"]
    for match in ("exact", "contains"):
        name = analytics.DEFAULT_CREW_MEMBER if match == "exact" else "moero"
        folded = crew["name"].fillna("\0").str.strip().str.lower()
        sel = crew[folded == name.lower()] if match == "exact" else crew[folded.str.contains(name)]
        roles = sel[["id", "name", "movie_id", "department", "job"]].drop_duplicates()
        got = _rows(analytics.crew_career(spark, world["dir"], name, match))
        assert len(got) == len(roles)
        assert sorted(got["movie_id"]) == sorted(roles["movie_id"])
    cast = world["cast"]
    roles = (cast[cast["id"].notna()][["id", "movie_id", "character", "order"]]
             .drop_duplicates().merge(m[["movie_id", "title"]], on="movie_id", how="left"))
    got = _rows(analytics.actor_filmography(spark, world["dir"]))
    assert len(got) == len(roles)


def test_shared_titles_and_search(spark, world):
    import re
    m = world["movies"]
    t = m[m["title"].notna()].copy()
    t["key"] = [re.sub(r"\s+", " ", x.lower()).strip() for x in t["title"]]
    grp = t.groupby("key")["movie_id"].nunique()
    exp_keys = sorted(grp[grp >= 2].index)
    got = _rows(analytics.shared_titles(spark, world["dir"]))
    assert sorted(got["title_key"]) == exp_keys

    from marquee.functions.text import fold_text
    q = fold_text(analytics.DEFAULT_TITLE_QUERY)
    hits = m[[(isinstance(a, str) and q in fold_text(a)) or (isinstance(b, str) and q in fold_text(b))
              for a, b in zip(m["title"], m["original_title"])]]
    got = _rows(analytics.title_search(spark, world["dir"]))
    assert sorted(got["movie_id"]) == sorted(hits["movie_id"])


def test_unknown_codes(spark, world):
    got = _rows(quality.unknown_codes(spark, world["dir"]))
    assert set(got["kind"]) <= {"language", "country"}
    assert (got["movies"] >= 1).all()


def test_person_name_variants(spark, world):
    from marquee.plans.silver import CHILD_TABLES, build_child
    credits = bronze.bronze_credits(spark, world["dir"])
    parts = []
    for name in ("cast", "crew"):
        t = build_child(CHILD_TABLES[name], credits).select("id", "name").toPandas()
        parts.append(t[t["id"].notna() & t["name"].notna()])
    e = pd.concat(parts)
    rows = []
    for pid, grp in e.groupby("id"):
        spellings = grp["name"].nunique()
        if spellings >= 2:
            folded = grp["name"].str.strip().str.lower().nunique()
            rows.append((int(pid), spellings, folded, len(grp)))
    exp = pd.DataFrame(rows, columns=["person_id", "spellings", "folded_spellings", "credits"])
    _same(_rows(quality.person_name_variants(spark, world["dir"])), exp, ["person_id"])


def test_unknown_codes_exact(spark, world):
    import json as _json
    from marquee.functions.json import LANGUAGE_ELEMENT, COUNTRY_ELEMENT, parse_json_array
    from pyspark.sql import functions as F
    movies = bronze.bronze_movies(spark, world["dir"])
    flat = movies.select(
        "id", "original_language",
        F.to_json(parse_json_array("spoken_languages", LANGUAGE_ELEMENT)).alias("langs"),
        F.to_json(parse_json_array("production_countries", COUNTRY_ELEMENT)).alias("countries")).toPandas()
    langs = set(bronze.language_codes(spark, world["dir"]).toPandas()["iso_639_1"])
    countries = set(bronze.country_codes(spark, world["dir"]).toPandas()["iso_3166_1"])
    used = defaultdict_set()
    for r in flat.itertuples(index=False):
        codes = set()
        if r.original_language is not None:
            codes.add(("language", r.original_language))
        for el in (_json.loads(r.langs) if r.langs else []) or []:
            if el and el.get("iso_639_1") is not None:
                codes.add(("language", el["iso_639_1"]))
        for el in (_json.loads(r.countries) if r.countries else []) or []:
            if el and el.get("iso_3166_1") is not None:
                codes.add(("country", el["iso_3166_1"]))
        for kind, code in codes:
            known = langs if kind == "language" else countries
            if code not in known:
                used[(kind, code)].add(None if pd.isna(r.id) else int(r.id))
    exp = pd.DataFrame([(k, c, len({i for i in ids if i is not None})) for (k, c), ids in used.items()],
                       columns=["kind", "code", "movies"])
    _same(_rows(quality.unknown_codes(spark, world["dir"])), exp, ["kind", "code"])


def defaultdict_set():
    from collections import defaultdict
    return defaultdict(set)


def test_revenue_by_director(spark, world):
    crew = world["crew"]
    d = crew[(crew["job"] == "Director") & crew["id"].notna()]
    directed = d[["movie_id", "id"]].drop_duplicates()
    j = directed.merge(world["movies"][["movie_id", "revenue"]].assign(has=1), on="movie_id", how="left")
    rows = []
    for pid, grp in j.groupby("id"):
        names = d[d["id"] == pid]["name"].dropna()
        counts = names.value_counts()
        name = sorted(counts[counts == counts.max()].index)[0] if len(counts) else None
        rev = grp["revenue"].dropna()
        rows.append((int(pid), name, len(grp), int(grp["has"].fillna(0).sum()),
                     float(rev.sum()) if len(rev) else None, float(rev.mean()) if len(rev) else None))
    exp = pd.DataFrame(rows, columns=["director_id", "director_name", "movies", "movies_with_facts",
                                      "total_revenue", "mean_revenue"])
    _same(_rows(analytics.revenue_by_director(spark, world["dir"])), exp, ["director_id"])
