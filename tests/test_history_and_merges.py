"""Stored tables that merges append to, and movie histories, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

from marquee.plans import history
from marquee.sources import bronze, storage
from tests.helpers import movie_row, movies_df


def at(hours: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)


def periods(deliveries):
    """(id, title, version, from, to) of (id, title, time, file) rows."""
    newest = {}
    for i, title, time, file in deliveries:
        if i is not None:
            newest[i, time] = max(newest.get((i, time), ("", "")), (file, title))
    out = []
    for i in {k[0] for k in newest}:
        starts, before = [], None
        for time in sorted(t for j, t in newest if j == i):
            title = newest[i, time][1]
            if not starts or title != before:
                starts.append((time, title))
            before = title
        ends = [t for t, _ in starts[1:]] + [None]
        out += [(str(i), title, n, time, end) for n, ((time, title), end) in enumerate(zip(starts, ends), 1)]
    return sorted(out, key=repr)


def got_periods(spark, root):
    return sorted(map(tuple, history.movie_history(spark, root).select("movie_id", "title", "version", "valid_from", "valid_to")
                      .collect()), key=repr)


def test_history_is_the_same_in_any_order(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice("ABB"), at(rng.randrange(0, 120, 6)), f"f{rng.randrange(4)}") for _ in range(160)]
    want = periods(rows)
    assert any(v > 3 for _, _, v, *_ in want)
    for k in range(2):
        rng.shuffle(rows)
        for n in range(0, 160, 40):
            part = rows[n:n + 40] + rows[:3]
            history.merge_movie_history(movies_df(spark, [movie_row(i, t, extracted_at=x, source_file=f) for i, t, x, f in part]), f"{scratch}/{k}")
        assert got_periods(spark, f"{scratch}/{k}") == want


def test_a_straggler_splits_and_joins_periods(spark, scratch):
    def merge(*rows):
        history.merge_movie_history(movies_df(spark, [movie_row(7, t, extracted_at=at(h), source_file=f) for t, h, f in rows]), scratch)

    merge(("A", 0, "a"), ("A", 48, "b"))
    assert got_periods(spark, scratch) == [("7", "A", 1, at(0), None)]
    merge(("B", 24, "c"))
    assert got_periods(spark, scratch) == [("7", "A", 1, at(0), at(24)), ("7", "A", 3, at(48), None), ("7", "B", 2, at(24), at(48))]
    merge(("A", 24, "d"))  # a later file corrects the same moment
    assert got_periods(spark, scratch) == [("7", "A", 1, at(0), None)]
    merge(("C", 90, "e"))
    day = history.catalog_at(spark, scratch, "2024-05-03 00:00:00").collect()
    assert [(r.title, r.valid_to) for r in day] == [("A", at(90))]


def test_periods_of_the_landing_tables_leave_no_gap(spark, small_dir):
    out = history.movie_version_history(spark, small_dir).toPandas().sort_values(["movie_id", "version"])
    movies = bronze.bronze_movies(spark, small_dir).where("id is not null")
    assert out.movie_id.nunique() == movies.select("id").distinct().count()
    follows = out.groupby("movie_id").valid_from.shift(-1)
    assert ((follows == out.valid_to) | (follows.isna() & out.valid_to.isna())).all()
    assert (out.groupby("movie_id").cumcount() + 1 == out.version).all()
    facts = out[history.FACTS].astype(object).where(out[history.FACTS].notna(), None)
    same = (facts == facts.shift()) | (facts.isna() & facts.shift().isna())
    assert not (same.all(axis=1) & (out.movie_id == out.movie_id.shift())).any()


def folders(spark, root):
    return json.loads(json.dumps(storage.current_publication(spark, root)["folders"]))
