"""Merges, publications, incremental runs and streams against full rebuilds."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from marquee.streaming.superseded import flag_superseded


def _by_days(df, cut1, cut2):
    day = F.regexp_extract("source_file", r"dt=([0-9-]+)", 1)
    return [df.where(day < cut1), df.where((day >= cut1) & (day < cut2)), df.where(day >= cut2)]


def test_movies_without_late_rows_send_nothing_back():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def arrive(*rows):
        return list(flag_superseded((1,), [pd.DataFrame(rows, columns=["day", "source_file", "extracted_at"])], state))

    state, (old, new) = State(), pd.to_datetime(["2024-05-01", "2024-05-02"])
    assert arrive((1, "a", new), (1, "a", old)) == []
    (late,) = arrive((2, "b", old), (2, "b", new))
    assert late.values.tolist() == [[1, "b", old, new]] and state.get == (new.to_pydatetime(),)
