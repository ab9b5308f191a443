"""Exact medians of groups of any size.

Equal values of a group are counted first. The counts are then sorted into ranges,
each in a partition of its own, so a large group covers many partitions. From the
totals per range it is known which one or two ranges hold the middle; only these
are searched. No task keeps more of a group than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root


def counted_values(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """(*keys, value, n, part): how often each group has each value, NULL included,
    sorted into ranges that ``part`` numbers. Computed once and kept."""
    spark = df.sparkSession
    checkpoint_root(spark)
    size = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.repartitionByRange(size, *keys, value).withColumn("part", F.spark_partition_id()).checkpoint()


def exact_median(counted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(*keys, median) from ``counted_values``. NULL values don't count; the median of
    an even number is the mean of the two in the middle. Groups without values are left out."""
    known = counted.where(F.col(value).isNotNull())
    ranges = Window.partitionBy(*keys)
    parts = known.groupBy(*keys, "part").agg(F.sum("n").alias("_size"))
    parts = parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("part").alias("_part"), "_size",
                         (F.sum("_size").over(ranges.orderBy("part")) - F.col("_size")).alias("_before"),
                         F.sum("_size").over(ranges).alias("_all"))
    # ranks of the two middle values, counted from 0
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = parts.where((F.col("_before") <= high) & (F.col("_before") + F.col("_size") > low))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    found = known.join(middle, [F.col("part") == F.col("_part"), *same])
    last = F.col("_before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy(value)) - 1
    places = found.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("n") + 1)
    hits = places.select(*keys, F.col(value).cast("double").alias("_v"),
                         (low.between(F.col("_first"), F.col("_last")).cast("int") + high.between(F.col("_first"), F.col("_last")).cast("int")).alias("_times"))
    return hits.where("_times > 0").groupBy(*keys).agg((F.sum(F.col("_v") * F.col("_times")) / 2).alias("median"))
