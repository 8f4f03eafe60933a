"""The landing manifest: one row per upload with its business date.

Arrival order is ``uploaded_at`` then ``upload_id``; it decides which upload
wins when an id or a file name is delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.filenames import business_date, is_csv

ARRIVAL_ORDER = ("uploaded_at", "upload_id")
LATE_AFTER_DAYS = 2


def landing_manifest(uploads: DataFrame) -> DataFrame:
    """Every upload with ``business_date``, ``is_csv`` and ``loadable``."""
    date = business_date(F.col("file_name"))
    csv = is_csv(F.col("file_name"))
    return uploads.select(
        "upload_id",
        "file_name",
        "uploaded_at",
        date.alias("business_date"),
        csv.alias("is_csv"),
        (csv & date.isNotNull()).alias("loadable"),
    )


def loadable_uploads(uploads: DataFrame) -> DataFrame:
    return landing_manifest(uploads).where(F.col("loadable"))


def arrival_key(order: tuple[str, ...] = ARRIVAL_ORDER) -> Column:
    """A struct that sorts uploads in arrival order."""
    return F.struct(*[F.col(c) for c in order])


def lag_days() -> Column:
    return F.datediff(F.to_date(F.col("uploaded_at")), F.col("business_date"))


def late_uploads(uploads: DataFrame, min_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Loadable uploads that arrived ``min_days`` or more after their business date."""
    return (
        loadable_uploads(uploads)
        .withColumn("lag_days", lag_days().cast("int"))
        .where(F.col("lag_days") >= min_days)
        .select("upload_id", "file_name", "business_date", "uploaded_at", "lag_days")
    )


def uploads_per_business_day(uploads: DataFrame, min_days: int = LATE_AFTER_DAYS) -> DataFrame:
    manifest = loadable_uploads(uploads)
    return manifest.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(lag_days() >= min_days, 1)).alias("late_uploads"),
        F.count_distinct("file_name").alias("distinct_names"),
    )


def upload_lag_hours(uploads: DataFrame) -> DataFrame:
    """Loadable uploads with the delay in hours after midnight of the business date."""
    midnight = F.col("business_date").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", midnight, F.col("uploaded_at"))
    return loadable_uploads(uploads).withColumn("lag_hours", micros.cast("double") / F.lit(3.6e9))


NAME_ORDER = ("file_name", *ARRIVAL_ORDER)


def uploads_in_ranges(uploads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Uploads dealt out by ranges of name and arrival, each with the number
    ``part`` of its range. Spark finds the ranges anew for each run of this plan,
    so write the result before reading it more than once."""
    count = partitions or int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return uploads.select(*NAME_ORDER).repartitionByRange(count, *NAME_ORDER).withColumn("part", F.spark_partition_id())


def previous_upload_of_name(ranged: DataFrame) -> DataFrame:
    """Each upload of the written :func:`uploads_in_ranges` with
    ``previous_upload_id``: the latest earlier upload (in arrival order) with the
    same file name, or NULL.

    A window partitioned by name would put every upload of a much-reused name
    in one task. Ranges split a large name over several tasks; ``lag`` runs inside
    each range, and the first row of a range takes the last row of the nearest
    non-empty range before it. That boundary table has one row per range, so
    broadcasting it is bounded by the partition count."""
    in_range = Window.partitionBy("part").orderBy(*NAME_ORDER)
    local = ranged.select(
        *NAME_ORDER,
        "part",
        F.lag("file_name").over(in_range).alias("lag_name"),
        F.lag("upload_id").over(in_range).alias("lag_id"),
    )
    last_of_range = ranged.groupBy("part").agg(F.max(F.struct(*NAME_ORDER)).alias("last"))
    before = last_of_range.select(
        "part", F.lag("last").over(Window.orderBy("part")).alias("before")
    )
    joined = local.join(F.broadcast(before), "part", "left")
    same_as_lag = F.when(F.col("lag_name") == F.col("file_name"), F.col("lag_id"))
    same_as_before = F.when(F.col("before.file_name") == F.col("file_name"), F.col("before.upload_id"))
    previous = F.when(F.col("lag_name").isNotNull(), same_as_lag).otherwise(same_as_before)
    return joined.select("upload_id", "file_name", "uploaded_at", previous.alias("previous_upload_id"))


def replaced_uploads(ranged: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads that reuse the name of an earlier upload, whether the bytes match.

    The previous upload of a name comes from ``previous_upload_of_name``. The
    byte comparison joins the two uploads' lines on (upload, line number) - a
    unique key, so a large file spreads evenly - and counts lines that differ
    or exist on one side only."""
    pairs = (
        previous_upload_of_name(ranged)
        .where(F.col("previous_upload_id").isNotNull())
        .select("upload_id", "file_name", "previous_upload_id")
    )
    text = lines.select("upload_id", "line_no", "line_text")
    current = pairs.select("upload_id").join(text, "upload_id")
    previous = (
        pairs.select("upload_id", "previous_upload_id")
        .join(text.withColumnRenamed("upload_id", "previous_upload_id"), "previous_upload_id")
        .select("upload_id", "line_no", F.col("line_text").alias("previous_text"))
    )
    compared = current.join(previous, ["upload_id", "line_no"], "full_outer")
    differing = (
        compared.where(~F.col("line_text").eqNullSafe(F.col("previous_text")))
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("differences"))
    )
    return pairs.join(differing, "upload_id", "left").select(
        "upload_id",
        "file_name",
        "previous_upload_id",
        F.col("differences").isNull().alias("same_bytes"),
    )


def upload_volume_by_hour(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads and data lines for each hour in which uploads arrived."""
    data = lines.where(F.col("line_no") > 1).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    hour = F.date_trunc("hour", "uploaded_at").cast("timestamp_ntz").alias("arrival_hour")
    return uploads.join(data, "upload_id", "left").groupBy(hour).agg(
        F.count(F.lit(1)).alias("uploads"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("data_lines")
    )
