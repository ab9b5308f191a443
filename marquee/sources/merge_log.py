"""Keyed tables that merges append to.

A merge writes its rows into a folder of their own and lists it in a new
manifest; nothing stored is rewritten, so merging 200 movies writes 200 rows.
Readers reduce all listed rows to what counts now, for example the newest version
of every key. When eight folders of about the same size have gathered, a merge
writes their reduced rows as one, so each row is rewritten a few times in all.

The reduction must give the same result in any order, in any grouping and with
repeated rows. Then merges can run at the same time and be repeated: of two that
finish together, the second lists its folder after the first one's. Folders
that are no longer listed stay until the deployment's retention removes them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.storage import MANIFESTS, current_publication, write_text

#: Folders of about the same size that are merged into one.
FAN_IN = 8

Reduction = Callable[[DataFrame], DataFrame]


def _relist(spark: SparkSession, root: str, change: Callable[[list[dict]], list[dict]]) -> list[dict]:
    """Publish ``change`` of the listed folders, again if another merge came first."""
    while True:
        manifest = current_publication(spark, root) or {"number": 0, "folders": []}
        number, folders = manifest["number"] + 1, change(manifest["folders"])
        try:
            write_text(spark, f"{root}/{MANIFESTS}/{number:010d}.json", json.dumps({"number": number, "folders": folders}))
            return folders
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise


def _write(df: DataFrame, root: str) -> dict:
    path = f"{root}/rows-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return {"path": path, "rows": df.sparkSession.read.schema(df.schema).parquet(path).count()}


def _crowded(folders: list[dict]) -> list[dict]:
    """Folders to merge into one, if enough have about the same size."""
    sizes: dict[int, list[dict]] = {}
    for f in folders:
        sizes.setdefault(int(math.log(max(1, f["rows"]), FAN_IN)), []).append(f)
    return next((same for _, same in sorted(sizes.items()) if len(same) >= FAN_IN), [])


def merge_rows(df: DataFrame, root: str, reduce: Reduction) -> None:
    """Merge the rows of ``df`` into the table under ``root``."""
    spark, root = df.sparkSession, root.rstrip("/")
    added = _write(reduce(df), root)
    if not added["rows"]:
        return
    folders = _relist(spark, root, lambda now: [*now, added])
    while old := _crowded(folders):
        paths = {f["path"] for f in old}
        merged = _write(reduce(spark.read.schema(df.schema).parquet(*sorted(paths))), root)

        def swapped(now: list[dict]) -> list[dict]:
            if not paths <= {f["path"] for f in now}:  # another merge has replaced them already
                return now
            return [merged, *(f for f in now if f["path"] not in paths)]

        folders = _relist(spark, root, swapped)


def merged_rows(spark: SparkSession, root: str, schema: T.StructType, reduce: Reduction) -> DataFrame:
    """The table under ``root`` with all merges so far; empty if there is none."""
    manifest = current_publication(spark, root.rstrip("/"))
    if manifest is None:
        return spark.createDataFrame([], schema)
    return reduce(spark.read.schema(schema).parquet(*(f["path"] for f in manifest["folders"])))
