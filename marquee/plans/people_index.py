"""An index from people's names to the landed credits files that hold them.

Looking up one person then reads the few files that the index lists instead of the
whole feed. The index is kept in buckets by name: a lookup reads one bucket, and
within it only the parts whose range of names fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.columns import strip_ws
from marquee.plans.silver import CHILD_TABLES, build_child
from marquee.sources import bronze, commits
from marquee.sources.storage import new_work_dir

BUCKETS = 64
ROLES = ("cast", "crew")
INDEX_SCHEMA = T.StructType([T.StructField("name_key", T.StringType()), T.StructField("role", T.StringType()),
                             T.StructField("source_file", T.StringType()), T.StructField("credits", T.LongType())])
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def name_key(name: Column) -> Column:
    """A name in lower case, without white space (of any alphabet) at both ends."""
    return F.lower(strip_ws(name))


def names_in_files(credits: DataFrame) -> DataFrame:
    """One row per name, role and file: how many credits the file has of that name."""
    people = [build_child(CHILD_TABLES[role], credits, keep=(F.col("source_file"),))
              .select(name_key(F.col("name")).alias("name_key"), F.lit(role).alias("role"), "source_file") for role in ROLES]
    return (reduce(DataFrame.unionByName, people).where(F.col("name_key").isNotNull())
            .groupBy("name_key", "role", "source_file").agg(F.count(F.lit(1)).alias("credits")))


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def index_people(spark: SparkSession, credits: DataFrame, root: str) -> str | None:
    """Add the files of ``credits`` that the index under ``root`` doesn't hold yet.

    Returns the run's id, or None if all files were known. A stopped run leaves no
    trace, and of two runs at the same time one fails, so no file counts twice.
    """
    run = commits.new_run_id(spark, root)
    known = commits.read_committed(spark, root, "files", FILES_SCHEMA)
    listed = commits.write_run_table(credits.select("source_file").distinct().join(known, "source_file", "left_anti"), root, "files", run)
    new = spark.read.schema(FILES_SCHEMA).parquet(listed)
    if new.isEmpty():
        return None
    names = names_in_files(credits.join(new, "source_file", "left_semi")).withColumn("bucket", _bucket(F.col("name_key")))
    (names.repartition("bucket").sortWithinPartitions("bucket", "name_key")
     .write.partitionBy("bucket").parquet(commits.run_path(root, "names", run)))
    commits.commit_run(spark, root, run)
    return run


def people_index(spark: SparkSession, root: str) -> DataFrame:
    """The whole index; filter on ``bucket`` to read a part of it."""
    schema = T.StructType([*INDEX_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    return commits.read_committed(spark, root, "names", schema)


def files_naming(spark: SparkSession, root: str, name: str, role: str | None = None) -> list[str]:
    """The files with credits of a person's name, in one role or in any."""
    key = name_key(F.lit(name))
    bucket, wanted = spark.range(1).select(_bucket(key), key).first()
    found = people_index(spark, root).where((F.col("bucket") == bucket) & (F.col("name_key") == wanted))
    if role:
        found = found.where(F.col("role") == role)
    return [r.source_file for r in found.select("source_file").distinct().collect()]


def credits_naming(spark: SparkSession, root: str, name: str, role: str = "cast") -> DataFrame:
    """The ``cast`` or ``crew`` rows of a person's name, read from only the files that
    the index lists. ``source_file`` must name files that Spark can read."""
    files = files_naming(spark, root, name, role)
    rows = (spark.read.schema(bronze.CREDITS_SCHEMA).parquet(*files) if files
            else spark.createDataFrame([], bronze.CREDITS_SCHEMA))
    return build_child(CHILD_TABLES[role], rows).where(name_key(F.col("name")) == name_key(F.lit(name)))


def person_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all landed credits files and return the index."""
    root = new_work_dir(spark, "people-index")
    index_people(spark, bronze.bronze_credits(spark, tables_dir), root)
    return people_index(spark, root).select(*INDEX_SCHEMA.fieldNames())
