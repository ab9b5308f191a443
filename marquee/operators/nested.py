"""Unnesting JSON-array columns into child rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.json import cell_element_count, parse_json_array
from marquee.operators.columns import fill_nulls

PLACEHOLDER_FLAG = "is_placeholder"


def unnest_outer(df: DataFrame, keep: Sequence[str | Column], array_col: str | Column,
                 alias: str = "element") -> DataFrame:
    """One row per element; a NULL or empty array gives one row with a NULL element."""
    return df.select(*keep, F.explode_outer(array_col).alias(alias))


def extract_fields(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """Lift struct fields to top-level columns and drop the struct."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, *[F.col(struct_col).getField(f).alias(f) for f in fields])


def flatten_json_array(
    df: DataFrame,
    keep: Sequence[str | Column],
    json_col: str,
    element: T.StructType,
    fields: Sequence[str] | None = None,
    defaults: Mapping[str, object] | None = None,
    flag_placeholder: bool = False,
) -> DataFrame:
    """Parse, unnest, lift and fill a JSON-array column in one projection.

    ``keep`` columns are repeated on each element row. Only ``fields`` are
    declared to the JSON parser, so unused element fields are never built.
    A cell without elements (NULL, empty, ``null``, ``[]``, ``[null]`` or
    unparseable) yields one placeholder row whose element fields are NULL
    before ``defaults`` fill them; no parent row is lost. With
    ``flag_placeholder`` a boolean column marks those rows.
    """
    fields = list(fields or element.fieldNames())
    declared = T.StructType([f for f in element.fields if f.name in fields])
    parsed = parse_json_array(json_col, declared)
    if flag_placeholder:
        # parse once; the count and the generator both read the parsed column
        staged = df.select(*keep, parsed.alias("_parsed"))
        keep_names = [c for c in staged.columns if c != "_parsed"]
        cols = [*keep_names, (cell_element_count(F.col("_parsed")) == 0).alias(PLACEHOLDER_FLAG)]
        exploded = staged.select(*cols, F.explode_outer("_parsed").alias("_element"))
    else:
        exploded = df.select(*keep, F.explode_outer(parsed).alias("_element"))
    lifted = [c for c in exploded.columns if c != "_element"]
    out = exploded.select(*lifted, *[F.col("_element").getField(f).alias(f) for f in fields])
    return fill_nulls(out, defaults or {})
