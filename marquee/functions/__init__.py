"""Column expressions used by the silver tables and queries."""

from marquee.functions.conversions import (
    cast_double,
    cast_float,
    cast_int,
    cast_string,
    parse_date,
    release_year,
)
from marquee.functions.json import (
    cell_element_count,
    parse_json_array,
)

__all__ = [
    "cast_double",
    "cast_float",
    "cast_int",
    "cast_string",
    "parse_date",
    "release_year",
    "cell_element_count",
    "parse_json_array",
]
