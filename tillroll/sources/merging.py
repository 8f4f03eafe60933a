"""Merging the many small files that repeated loads leave in a ledger.

The dates concerned are first written to a table beside the ledger, which appears
there all at once, by a rename. From then on readers take these dates from that
table, whatever the ledger holds for them, until they are rewritten in the ledger
as well and the table is moved away. So a merge stopped at any point neither loses
nor doubles a row; the next load, withdrawal or merge ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.lake import ORIGIN_SCHEMA, merged_path, path_exists, read_rows

FILE_BYTES = 128 * 1024**2


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give the folder ``source`` the place ``target``, where nothing is yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def files_by_date(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """For every date of the table at ``path`` its rows, the files they stand in and
    how many files of ``file_bytes`` would do. Reads no column, only file footers."""
    rows = spark.read.schema(ORIGIN_SCHEMA).parquet(path)
    files = rows.select("transaction_date", "_metadata.file_path", "_metadata.file_size")
    files = files.groupBy("transaction_date", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("transaction_date").agg(
        F.sum("rows").alias("transaction_count"),
        F.count(F.lit(1)).alias("files"),
        F.ceil(F.sum("file_size") / file_bytes).alias("enough"),
    )


def _write_parts(rows: DataFrame, part: F.Column, path: str, mode: str) -> None:
    """Write one file for each date and ``part``, its rows by product, so that a
    report on one product skips most of a large file. Replaces only dates in ``rows``."""
    rows = rows.withColumn("part", part).repartition("transaction_date", "part")
    rows = rows.sortWithinPartitions("transaction_date", "name").select(*ORIGIN_SCHEMA.names)
    writer = rows.write.mode(mode).partitionBy("transaction_date")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def finish_merge(spark: SparkSession, ledger: str, work_dir: str) -> None:
    """End the merge that a stopped run left in ``ledger``, if any. Whatever adds to
    a ledger or takes from it does this first. The merge's table goes to ``work_dir``."""
    merged = merged_path(ledger)
    if path_exists(spark, merged):
        rows = spark.read.schema(ORIGIN_SCHEMA).parquet(merged)
        _write_parts(rows, F.col("_metadata.file_path"), ledger, "overwrite")
        move_folder(spark, merged, f"{work_dir}/merged")


def merge_files(spark: SparkSession, ledger: str, work_dir: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Bring the rows of each date of ``ledger`` into one file, or into several where
    one would exceed ``file_bytes``. Dates that already are so stay untouched.

    Returns the rows of each date and its files before and after; files without rows
    don't count, and an absent ledger has no dates. ``work_dir`` is a folder that does
    not exist yet. No other job may write to the ledger meanwhile."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], "transaction_date date, transaction_count long, files_before long, files_after long")
    finish_merge(spark, ledger, f"{work_dir}/earlier")
    files_by_date(spark, ledger, file_bytes).write.parquet(f"{work_dir}/before")
    before = spark.read.parquet(f"{work_dir}/before")
    copies = f"{work_dir}/copies"
    wanted, attempt = before.where("files > enough").select("transaction_date", "enough"), 0
    while not wanted.isEmpty():
        attempt += 1
        copy = f"{copies}/{attempt}"
        rows = read_rows(spark, ledger, ORIGIN_SCHEMA).join(wanted, "transaction_date")
        _write_parts(rows, F.pmod(F.xxhash64(*ORIGIN_SCHEMA.names), "enough"), copy, "errorifexists")
        # Merged rows take less room, so fewer files may do than their old sizes told.
        found = files_by_date(spark, copy, file_bytes)
        if found.where("files > enough").isEmpty():
            move_folder(spark, copy, merged_path(ledger))
            finish_merge(spark, ledger, copies)
            _remove(spark, copies)  # made above, in this run
            break
        wanted = found.select("transaction_date", F.least("files", "enough").alias("enough"))
    after = files_by_date(spark, ledger).select("transaction_date", F.col("files").alias("files_after"))
    return before.withColumnRenamed("files", "files_before").drop("enough").join(after, "transaction_date")
