"""Exactly-once micro-batch steps for ``foreachBatch``.

A step maps (previous state tables, micro-batch) to new state tables and a
batch output. Everything a batch writes goes into one new generation whose
manifest records the batch id and the list of all batch outputs so far;
creating that manifest is the single commit point. A batch replayed after a
failure finds its id already committed and is skipped, and an uncommitted
batch left nothing visible, so each input row affects the result once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import current_publication, publish_atomic


def last_batch(spark: SparkSession, root: str) -> int:
    manifest = current_publication(spark, root)
    return manifest.get("batch_id", -1) if manifest else -1


def state_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    manifest = current_publication(spark, root)
    if manifest is None or name not in manifest["tables"]:
        return None
    return spark.read.parquet(manifest["tables"][name])


def batch_outputs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch outputs, in commit order."""
    manifest = current_publication(spark, root)
    paths = manifest.get("outputs", []) if manifest else []
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_batch(spark: SparkSession, root: str, batch_id: int, batch: DataFrame,
              step: Callable[[dict, DataFrame], tuple[dict, DataFrame | None]],
              state_names: tuple[str, ...]) -> None:
    manifest = current_publication(spark, root)
    if manifest is not None and manifest.get("batch_id", -1) >= batch_id:
        return
    previous = {n: state_table(spark, root, n) for n in state_names}
    new_state, output = step(previous, batch)
    tables = dict(new_state)
    if output is not None:
        tables["output"] = output
    outputs = list(manifest.get("outputs", [])) if manifest else []

    def listing(paths):
        return {"batch_id": batch_id,
                "outputs": outputs + ([paths["output"]] if "output" in paths else [])}

    publish_atomic(spark, tables, root, extra_from_paths=listing)
