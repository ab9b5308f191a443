"""Ranking over a whole DataFrame without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import checkpoint_root


def global_dense_rank(df: DataFrame, col: str, out: str, descending: bool = True,
                      partitions: int | None = None) -> DataFrame:
    """Dense rank of ``col`` over all rows (NULLs last, ranked after values).

    A window with no partition key would move every row into one task. Here
    the distinct values are range-partitioned and materialized once, each
    partition counts its values, the per-partition offsets (one small row per
    partition) are summed, and each value's rank is its partition offset plus
    its position inside the partition. The ranks are then joined back.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = F.desc_nulls_last(col) if descending else F.asc_nulls_last(col)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (df.select(col).distinct()
                .repartitionByRange(n, order)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint())
    sizes = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_part").orderBy(order)
    ranks = (values.join(F.broadcast(offsets), "_part")
                   .select(col, (F.col("_off") + F.row_number().over(w_in)).cast("int").alias(out)))
    return df.join(ranks, df[col].eqNullSafe(ranks[col]), "left").drop(ranks[col])
