"""Work folders, table sinks and atomic publications on any Hadoop file system.

Jobs that write tables take their roots as arguments. The ``(spark,
tables_dir)`` query functions need a place of their own: they use a fresh
folder under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names shared storage. Only a local-mode session without
that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only for
    a local-mode session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/marquee-work/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small file, whole or not at all; without ``overwrite`` an
    existing file is an error, which makes creation a commit point."""
    jvm = spark._jvm
    folder, _, name = path.rpartition("/")
    fs, part = _fs(spark, f"{folder}/_writing-{name}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if overwrite else rename.NONE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(part), target, how)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def table_overwrite(df: DataFrame, uri: str, fmt: str = "parquet",
                    max_records_per_file: int | None = None) -> None:
    """Replace a table's whole contents at ``uri``, as readers see it.

    The rows are written as a new generation under ``uri`` and a manifest
    switches readers to it (read with ``read_published(spark, uri, "data")``).
    Nothing is deleted: earlier generations stay until their owner removes
    them, and a failed write leaves the previous contents visible.
    """
    publish_atomic(df.sparkSession, {"data": df}, uri, fmt, max_records_per_file=max_records_per_file)


def publish_tables(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict:
    """Write a name-to-DataFrame mapping under ``root`` and publish all of it
    at once; returns the manifest."""
    return publish_atomic(tables[next(iter(tables))].sparkSession, tables, root, fmt)


# --- atomic publications -------------------------------------------------
#
# A publication root holds generation folders and a ``_manifests`` folder.
# A generation becomes visible only when its manifest file is created; the
# visible publication is the one with the highest manifest number. A run that
# fails before creating its manifest leaves the previous publication as it was.

MANIFESTS = "_manifests"


def _manifest_numbers(spark: SparkSession, root: str) -> list[int]:
    nums = []
    for name in list_names(spark, f"{root}/{MANIFESTS}"):
        if name.endswith(".json") and name[:-5].isdigit():
            nums.append(int(name[:-5]))
    return sorted(nums)


def current_publication(spark: SparkSession, root: str) -> dict | None:
    """The manifest of the visible publication, or None if there is none."""
    nums = _manifest_numbers(spark, root)
    if not nums:
        return None
    return json.loads(read_text(spark, f"{root}/{MANIFESTS}/{nums[-1]:010d}.json"))


def publish_atomic(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   fmt: str = "parquet", extra: Mapping | None = None,
                   extra_from_paths=None, max_records_per_file: int | None = None) -> dict:
    """Write all tables into a new generation, then make it visible at once."""
    root = root.rstrip("/")
    nums = _manifest_numbers(spark, root)
    number = (nums[-1] + 1) if nums else 1
    generation = f"gen-{number:010d}-{uuid.uuid4().hex[:8]}"
    paths = {name: df for name, df in tables.items() if isinstance(df, str)}
    pending = {name: df for name, df in tables.items() if not isinstance(df, str)}

    def write(item):
        name, df = item
        uri = f"{root}/{generation}/{name}"
        writer = df.write.mode("errorifexists").format(fmt)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.save(uri)
        return name, uri

    # independent tables are written as concurrent Spark jobs; the manifest
    # below is still the single commit point
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(pending)))) as pool:
        for name, uri in pool.map(write, pending.items()):
            paths[name] = uri
    manifest = {"number": number, "generation": generation, "format": fmt,
                "tables": paths, **(dict(extra) if extra else {})}
    if extra_from_paths is not None:
        manifest.update(extra_from_paths(paths))
    write_text(spark, f"{root}/{MANIFESTS}/{number:010d}.json", json.dumps(manifest))
    return manifest


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    manifest = current_publication(spark, root)
    if manifest is None or name not in manifest["tables"]:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return spark.read.format(manifest["format"]).load(manifest["tables"][name])


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: row_count and movie_count (distinct non-NULL movie_id).

    Each table is reduced to one row by a partial aggregate; only those rows
    are unioned.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct("movie_id").alias("movie_count"))
                       .select(F.lit(name).alias("table_name"), "row_count", "movie_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
