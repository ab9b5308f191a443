"""Text normalization for search keys."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The helpers below run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"\s+")


def fold_text(s: str | None) -> str | None:
    """Compatibility decomposition, combining marks removed, lower case,
    white-space runs made one space, trimmed."""
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s)
    d = "".join(ch for ch in d if not unicodedata.combining(ch))
    return _SPACE.sub(" ", d.lower()).strip()


@F.pandas_udf(T.StringType())
def fold_text_udf(s: pd.Series) -> pd.Series:
    """Vectorized ``fold_text``; Spark has no built-in Unicode decomposition."""
    return s.map(fold_text, na_action="ignore")
