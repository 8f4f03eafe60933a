"""A Spark session configured for the ingest and the reports.

The library never changes a session it is handed; this helper is for the
command line and for scripts that start their own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from:
# * adaptive execution re-plans joins from runtime sizes (broadcasting a
#   small side it has measured), splits skewed join partitions, and sizes the
#   partitions written after a ``rebalance`` hint;
# * a UTC session time zone keeps dates independent of the machine;
# * Arrow moves batches to the few vectorised pandas UDFs.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For one machine and small tables: fewer shuffle partitions, and partitions
# small enough that a write into hundreds of date folders still uses every
# core instead of one coalesced task.
SMALL_DATA = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    small_data: bool = False,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    if small_data:
        settings.update(SMALL_DATA)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
