"""A keyed, versioned Parquet sink for streaming aggregates.

An aggregation in ``update`` mode emits, per micro-batch, only the groups
whose value changed. Each batch's rows are written under their own
``batch_id`` partition (replaced if the batch is retried after a failure),
and readers take the row of the latest batch per key. The sink therefore
never rewrites old data, stays exact across restarts, and its read cost is
proportional to the number of updates, not to the stream's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.lake import path_exists


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str], schema) -> DataFrame:
    """The newest version of every key. ``schema`` describes keys and values
    so that an empty sink still reads with the right types."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    versions = spark.read.schema(with_batch).parquet(path)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("v")
    grouped = versions.groupBy(*keys).agg(newest) if keys else versions.agg(newest)
    return grouped.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
