"""Column operators on small made-up rows, NULLs and repeats included."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.conversions import cast_double, cast_float, cast_int, cast_string, parse_date
from marquee.operators import columns as ops
from marquee.operators.nested import extract_fields, unnest_outer


def _df(spark):
    # made-up rows for the test
    return spark.createDataFrame(
        [(1, "a", None, "x"), (1, "a", None, "x"), (2, None, "c0", "y"), (None, "b", "c1", None)],
        "id bigint, name string, credit_id string, tag string")


def test_projection_rename_derive_drop(spark):
    df = _df(spark)
    p = ops.project_columns(df, ["name", "id"])
    assert p.columns == ["name", "id"]
    r = ops.rename_columns(df, {"id": "movie_id"})
    assert r.columns[0] == "movie_id"
    d = ops.derive_columns(df, {"id": cast_string("id"), "n": F.length("name")})
    assert d.dtypes[0] == ("id", "string") and "n" in d.columns
    assert ops.drop_columns(df, ["tag"]).columns == ["id", "name", "credit_id"]


def test_fill_only_named_columns(spark):
    out = ops.fill_nulls(_df(spark), {"credit_id": "0000000000"}).collect()
    assert [r.credit_id for r in out].count("0000000000") == 2
    assert sum(r.name is None for r in out) == 1 and sum(r.tag is None for r in out) == 1


def test_distinct_keys_count_null_once(spark):
    df = _df(spark)
    assert ops.distinct_rows(df, ["id"]).count() == 3
    assert ops.count_distinct_keys(df, ["id"]).first()[0] == 3
    assert df.select(F.count_distinct("id")).first()[0] == 2


def test_limits(spark):
    df = _df(spark)
    assert ops.limit_rows(df, 2).count() == 2
    top = ops.limit_rows(df, 1, [F.desc_nulls_last("id")]).first()
    assert top.id == 2


def test_unnest_and_extract(spark):
    df = spark.createDataFrame([(1, [{"a": 1, "b": "x"}, {"a": 2, "b": None}]), (2, []), (3, None)],
                               "k int, arr array<struct<a:int,b:string>>")
    u = unnest_outer(df, ["k"], "arr", "e")
    assert sorted((r.k, r.e is None) for r in u.collect()) == [(1, False), (1, False), (2, True), (3, True)]
    e = extract_fields(u, "e", ["a", "b"])
    assert e.columns == ["k", "a", "b"]
    assert sorted(((r.k, r.a) for r in e.collect()), key=repr) == [(1, 1), (1, 2), (2, None), (3, None)]


def test_scalar_conversions(spark):
    row = spark.createDataFrame([("162.7", "abc", 150.437577, "2009-12-10", 3e9)],
                                "a string, b string, c double, d string, e double").select(
        cast_int("a").alias("i"), cast_double("b").alias("x"), cast_float("c").alias("f"),
        parse_date("d").alias("dt"), cast_int("e").alias("big")).first()
    assert row.i == 162 and row.x is None and abs(row.f - 150.43758) < 1e-4
    assert str(row.dt) == "2009-12-10" and row.big is None
