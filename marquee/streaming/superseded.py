"""Per-movie state function for versions superseded on arrival.

It runs in Python workers under ``applyInPandasWithState`` and is shipped
by value, so executors need not have this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_COLUMNS = ["movie_id", "source_file", "extracted_at", "newest_seen"]


def flag_superseded(key, batches, state):
    """Walk this movie's rows of the micro-batch file by file in landing order;
    a row is superseded when an earlier-landed file held a newer version.
    State keeps the greatest extracted_at seen in files already processed."""
    from itertools import groupby

    import pandas as pd

    # plain rows: most movies have one or two in a batch, for which frames are slow
    rows = sorted((r for pdf in batches for r in zip(pdf["day"], pdf["source_file"], pdf["extracted_at"]) if not pd.isna(r[2])),
                  key=lambda r: r[:2])
    newest = pd.Timestamp(state.get[0]) if state.exists else None
    out = []
    for (_, source_file), group in groupby(rows, key=lambda r: r[:2]):
        times = [r[2] for r in group]
        if newest is not None:
            out += [(key[0], source_file, t, newest) for t in times if t < newest]
        newest = max(times) if newest is None else max(newest, *times)
    if newest is not None:
        state.update((newest.to_pydatetime(),))
    if out:
        yield pd.DataFrame(out, columns=OUT_COLUMNS)
