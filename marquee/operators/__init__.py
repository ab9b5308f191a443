"""DataFrame-to-DataFrame building blocks."""

from marquee.operators.columns import (
    count_distinct_keys,
    derive_columns,
    distinct_rows,
    drop_columns,
    fill_nulls,
    limit_rows,
    project_columns,
    rename_columns,
    strip_ws,
)
from marquee.operators.nested import extract_fields, flatten_json_array, unnest_outer
from marquee.operators.versions import latest_per_key

__all__ = [
    "count_distinct_keys",
    "derive_columns",
    "distinct_rows",
    "drop_columns",
    "fill_nulls",
    "limit_rows",
    "project_columns",
    "rename_columns",
    "strip_ws",
    "extract_fields",
    "flatten_json_array",
    "unnest_outer",
    "latest_per_key",
]
