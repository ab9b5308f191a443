"""Property checks of the JSON flattening on generated cells."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.plans import silver
from tests.helpers import movie_row, movies_df

element = st.fixed_dictionaries(
    {},
    optional={"id": st.one_of(st.integers(-2**31, 2**31 - 1), st.integers(2**31, 2**40),
                              st.text(max_size=3), st.none()),
              "name": st.one_of(st.text(max_size=8), st.integers(0, 99), st.none()),
              "extra": st.integers()})
cell = st.one_of(
    st.none(),
    st.sampled_from(["", "null", "[]", "[null]", "not json", "[1,2]", '{"id": 3, "name": "x"}']),
    st.lists(element, max_size=5).map(json.dumps),
    st.lists(element, min_size=1, max_size=5).map(lambda xs: json.dumps(xs)[:-3]),  # truncated
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell, min_size=1, max_size=12))
def test_every_delivery_keeps_at_least_one_row(spark, cells):
    # made-up cells for the test, many deliberately malformed
    df = movies_df(spark, [movie_row(i, genres=c) for i, c in enumerate(cells)])
    out = silver.build_table("genres", df, None).collect()
    by_movie = {}
    for r in out:
        by_movie.setdefault(r.movie_id, []).append(r)
    assert set(by_movie) == {str(i) for i in range(len(cells))}
    for i, c in enumerate(cells):
        rows = by_movie[str(i)]
        assert all(r.id is not None for r in rows)
        try:
            parsed = json.loads(c) if c is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, list) and parsed and all(isinstance(e, dict) for e in parsed):
            expected = sorted(((_expected_id(e), _expected_name(e)) for e in parsed), key=repr)
            assert sorted(((r.id, r.name) for r in rows), key=repr) == expected
        elif not isinstance(parsed, dict):
            assert len(rows) == 1 and rows[0].id == -9999 and rows[0].name is None


def _expected_id(e):
    v = e.get("id")
    ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
    return v if ok else -9999


def _expected_name(e):
    v = e.get("name")
    return str(v) if isinstance(v, int) else v
