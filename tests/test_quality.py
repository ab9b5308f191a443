"""Data-quality reports: invariants over the odd-row tables and small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import quality, silver
from marquee.sources import bronze
from tests.helpers import movie_row, movies_df


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_cell_health_partitions_every_row(spark, odd_dir):
    rows = {r.column_name: r for r in quality.json_cell_health(spark, odd_dir).collect()}
    movies = bronze.bronze_movies(spark, odd_dir).count()
    credits = bronze.bronze_credits(spark, odd_dir).count()
    for name, r in rows.items():
        total = movies if name in bronze.MOVIES_JSON_COLUMNS else credits
        assert r.null_cells + r.empty_arrays + r.bad_cells + r.element_cells == total, name


def test_cell_health_classifies_cells(spark):
    # made-up cells for the test, some deliberately corrupted
    cells = [None, "[]", "", "null", "[null]", "not json", '[{"id":1,"name":"a"},{"id":2,"name":"b"}]',
             '{"id":7,"name":"solo"}']
    df = movies_df(spark, [movie_row(i, genres=c) for i, c in enumerate(cells)])
    no_credits = spark.createDataFrame([], bronze.CREDITS_SCHEMA)
    r = {x.column_name: x for x in quality.json_cell_health_df(df, no_credits).collect()}["genres"]
    assert (r.null_cells, r.empty_arrays, r.bad_cells, r.element_cells, r.elements) == (1, 4, 1, 2, 3)


def test_sentinel_audit_splits_placeholders(spark, odd_dir):
    audit = {r.table_name: r for r in quality.sentinel_audit(spark, odd_dir).collect()}
    tables = silver.silver_views(spark, odd_dir)
    for name, spec in silver.CHILD_TABLES.items():
        r = audit[name]
        t = tables[name]
        assert r.row_count == t.count()
        assert r.sentinel_rows == t.where(F.col(spec.filled) == F.lit(spec.sentinel)).count()
        assert r.placeholder_rows <= r.sentinel_rows
        assert r.real_missing == r.sentinel_rows - r.placeholder_rows


def test_quarantine_gives_every_reason(spark):
    # made-up deliveries for the test, deliberately faulty
    df = movies_df(spark, [movie_row(None, release_date="2009-02-30", genres="not json"),
                           movie_row(2, release_date="2009-12-10", genres="[]"),
                           movie_row(3, genres="[null]", keywords="")])
    got = sorted(((r.id, r.reason, r.json_column) for r in quality.quarantine_reasons_df(df).collect()),
                 key=repr)
    expected = [(None, "null_id", None), (None, "bad_release_date", None),
                (None, "bad_json", "genres"), (3, "bad_json", "genres"), (3, "bad_json", "keywords")]
    assert got == sorted(expected, key=repr)
    assert [r.id for r in quality.clean_movies_df(df).collect()] == [2]
