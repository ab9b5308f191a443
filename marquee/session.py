"""A SparkSession with the settings the jobs assume.

On a cluster the deployment supplies master, memory and storage settings;
this helper only pins what results depend on (UTC session time zone) and
turns on adaptive execution, which coalesces small shuffle partitions,
splits skewed join partitions and turns joins with a small side into
broadcast joins from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
