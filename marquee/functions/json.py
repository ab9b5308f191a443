"""Reading JSON-array cells.

A cell is parsed with Spark's JSON reader in its default, permissive mode:
a lone object counts as one element, single quotes are accepted, keys match
case-sensitively, unknown keys are ignored, a value that does not fit its
field's type makes only that field NULL (partial results), and a number in a
text field becomes its text. NULL, empty, ``'null'`` and unparseable cells
parse to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Element types of the seven JSON columns of the two feeds.
CAST_ELEMENT = element_schema([
    ("cast_id", T.IntegerType()),
    ("character", T.StringType()),
    ("credit_id", T.StringType()),
    ("gender", T.IntegerType()),
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("order", T.IntegerType()),
])
CREW_ELEMENT = element_schema([
    ("credit_id", T.StringType()),
    ("department", T.StringType()),
    ("gender", T.IntegerType()),
    ("id", T.IntegerType()),
    ("job", T.StringType()),
    ("name", T.StringType()),
])
ID_NAME_ELEMENT = element_schema([("id", T.IntegerType()), ("name", T.StringType())])
COUNTRY_ELEMENT = element_schema([("iso_3166_1", T.StringType()), ("name", T.StringType())])
LANGUAGE_ELEMENT = element_schema([("iso_639_1", T.StringType()), ("name", T.StringType())])


def parse_json_array(c: Column | str, element: T.StructType) -> Column:
    """Parse JSON text into ``ARRAY<element>``; bad or empty cells give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.from_json(c, T.ArrayType(element))


def cell_element_count(parsed: Column) -> Column:
    """Number of non-NULL elements of a parsed cell (0 for a NULL array)."""
    return F.coalesce(F.size(F.filter(parsed, lambda x: x.isNotNull())), F.lit(0))
