"""The ingest job: landing uploads to the date-partitioned ledger.

One run takes a set of uploads (their metadata and their lines) and

1. checks each loadable upload's header and splits its data lines into fields;
2. classifies every row (reject reason or typed values) and writes the result
   once to the lake's deliveries, cutting the lineage so that later steps and
   executor retries read the parsed rows instead of re-parsing the text;
3. then, as concurrent Spark jobs over the staged rows:
   * writes the rejects to the quarantine table;
   * archives the bytes and the clean rows of the latest upload of every file
     name by business date, replacing an older upload of the same name;
   * drops ids repeated within an upload, dates and renames the rest, keeps
     the first delivery of each id in arrival order, removes ids the ledger
     already holds, and stages the rows to append (a later read would see the
     grown ledger);
4. appends the staged rows to the ledger, partitioned by transaction date;
5. writes a per-upload account of rejected, duplicated, already loaded and
   appended rows.

Re-running over the same uploads appends nothing: every id it would add is
already in the ledger, and every other output is replaced, not doubled. Uploads
that were withdrawn from the lake are left out.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import dedup, ledger, manifest, validation
from tillroll.schemas import LEDGER_COLUMNS, UPLOAD_SCHEMA
from tillroll.sources.lake import Lake, glob_matches, ledger_table, path_exists, read_ledger, withdrawn_uploads
from tillroll.sources.merging import finish_merge, move_folder

ARRIVAL_ORDER = manifest.ARRIVAL_ORDER

DATE_PARTITIONS = ["year", "month", "day"]
ARCHIVE_PARTITIONS = [*DATE_PARTITIONS, "file_name"]
_PARTITION_FIELDS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
]
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("content", T.BinaryType()),
        *_PARTITION_FIELDS,
    ]
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount_excl_tax", T.DecimalType(18, 2)),
        T.StructField("amount_inc_tax", T.DecimalType(18, 2)),
        *_PARTITION_FIELDS,
    ]
)
ROW_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("reason", T.StringType()),
        *CLEAN_SCHEMA.fields[2:7],
        T.StructField("batch_id", T.LongType()),
    ]
)
CHECKED_SCHEMA = T.StructType(
    [
        *UPLOAD_SCHEMA.fields,
        T.StructField("business_date", T.DateType()),
        T.StructField("header_ok", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass
class IngestResult:
    """What one ingest run produced; every DataFrame reads a written table."""

    lake: Lake
    work_dir: str
    appended: DataFrame
    reconciliation: DataFrame

    def appended_rows(self) -> DataFrame:
        return self.appended.select(*LEDGER_COLUMNS)


def _write(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite" and partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions it holds (a re-run replaces its files, others stay). The
    ``rebalance`` hint groups each partition's rows into few files and lets
    adaptive execution split a very large one. A table that does not exist
    yet is simply created, which spares the replace step of the commit."""
    spark = df.sparkSession
    mode = "overwrite" if path_exists(spark, path) else "errorifexists"
    _write(df.hint("rebalance", *partition_by), path, mode=mode, partition_by=partition_by)


def write_file_folders(df: DataFrame, path: str) -> None:
    """Write ``df`` with a folder for each uploaded file, replacing only the
    folders of the files it holds.

    Making a folder costs more than the few rows in it, so rows aren't gathered by
    size. They are dealt out by ranges of date and name: all tasks make folders, and
    most days are made by one task and moved to their place as a whole."""
    spark = df.sparkSession
    mode = "overwrite" if path_exists(spark, path) else "errorifexists"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write(df.repartitionByRange(tasks, *ARCHIVE_PARTITIONS), path, mode=mode, partition_by=ARCHIVE_PARTITIONS)


def read_file_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`write_file_folders` wrote to ``path``. It is opened by its
    dates: each is then listed by one task, while a task for each file would send the
    driver far more than the file's place."""
    dates = f"{path}/year=*/month=*/day=*"
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(dates if glob_matches(spark, dates) else path)


def _end_replacement(spark: SparkSession, path: str, schema: T.StructType, work_dir: str) -> None:
    """Bring the dates that wait beside the table at ``path`` into it, if there are any."""
    waiting = f"{path}_next"
    if path_exists(spark, waiting):
        write_partitioned(spark.read.schema(schema).parquet(waiting), path, DATE_PARTITIONS)
        move_folder(spark, waiting, f"{work_dir}/replaced-{uuid.uuid4().hex}")


def replace_files(rows: DataFrame, files: DataFrame, path: str, work_dir: str) -> None:
    """Put ``rows`` into the table at ``path``, in place of all that it has of ``files``
    (year, month, day, file_name).

    The table has a folder for each business date, since a folder for each file costs
    far more than the few rows in it. A name tells its date, so only the dates of
    ``files`` are written anew. They are complete beside the table before any of them
    is replaced; if a run stops in between, the next one ends that."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        write_partitioned(rows, path, DATE_PARTITIONS)
        return
    _end_replacement(spark, path, rows.schema, work_dir)
    old = spark.read.schema(rows.schema).parquet(path)
    kept = old.join(files.select(*DATE_PARTITIONS).distinct(), DATE_PARTITIONS, "left_semi")
    kept = kept.join(files.select("file_name"), "file_name", "left_anti")
    copy = f"{work_dir}/dates-{uuid.uuid4().hex}"
    write_partitioned(kept.select(*rows.columns).unionByName(rows), copy, DATE_PARTITIONS)
    move_folder(spark, copy, f"{path}_next")
    _end_replacement(spark, path, rows.schema, work_dir)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: a lineage cut that survives the
    loss of executors, unlike a cache."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _write(df, path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)


def stage_files(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Landing files as one table. An ingest reads its input several times, and
    opening many small files takes far longer than reading them from a few large ones."""
    kept = stage(spark, files.drop("text").hint("rebalance"), path)
    return kept.withColumn("text", F.decode("content", "UTF-8"))


def run_concurrently(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs and re-raise the
    first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def latest_upload_per_name(checked: DataFrame) -> DataFrame:
    """For every file name, the last loadable upload in arrival order, with
    the archive partition values."""
    latest = checked.groupBy("file_name").agg(
        F.max(F.struct("uploaded_at", "upload_id", "business_date")).alias("w")
    )
    return latest.select(
        F.year("w.business_date").alias("year"),
        F.month("w.business_date").alias("month"),
        F.dayofmonth("w.business_date").alias("day"),
        "file_name",
        F.col("w.upload_id").alias("upload_id"),
    )


def archive_content(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """Each archived upload's bytes: its lines in order, each followed by a
    line feed; empty for an upload without lines. A file's bytes form one
    value, so one file is assembled by one task (bounded by that file)."""
    wanted = lines.join(latest.select("upload_id"), "upload_id", "left_semi")
    text = wanted.groupBy("upload_id").agg(
        F.expr("string_agg(concat(line_text, '\\n'), '') WITHIN GROUP (ORDER BY line_no)").alias(
            "text"
        )
    )
    return latest.join(text, "upload_id", "left").select(
        "year",
        "month",
        "day",
        "file_name",
        "upload_id",
        F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("content"),
    )


def clean_rows_of_latest(latest: DataFrame, clean: DataFrame) -> DataFrame:
    return clean.join(latest, "upload_id").select(
        "year",
        "month",
        "day",
        "file_name",
        "upload_id",
        "line_no",
        "id",
        "category",
        "description",
        "quantity",
        "amount_excl_tax",
        "amount_inc_tax",
    )


def clean_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """The clean rows of the uploads that the archive holds. A replacement without
    clean rows leaves those of the upload before it if its date has no others; they
    don't count."""
    schema = T.StructType([T.StructField("upload_id", T.LongType()), *CLEAN_SCHEMA.fields])
    held = spark.read.schema(ARCHIVE_SCHEMA).parquet(lake.archive).select("file_name", "upload_id")
    held = held.join(withdrawn_uploads(spark, lake), "upload_id", "left_anti")
    rows = spark.read.schema(schema).parquet(lake.clean).where("line_no is not null")
    return rows.join(held, ["file_name", "upload_id"], "left_semi").select(*schema.names)


def deliveries(spark: SparkSession, lake: Lake, ids: DataFrame | None = None) -> DataFrame:
    """The loadable rows of every upload in ``lake`` that was not withdrawn, with
    their upload and its arrival; ``ids(id)`` narrows them down. Rows of an upload
    that several runs took in are read from one of them."""
    uploads = spark.read.schema(CHECKED_SCHEMA).parquet(lake.uploads)
    uploads = uploads.join(withdrawn_uploads(spark, lake), "upload_id", "left_anti")
    values = F.struct(*[c for c in uploads.columns if c != "upload_id"])
    uploads = uploads.groupBy("upload_id").agg(F.min_by(values, "batch_id").alias("u")).select("upload_id", "u.*")
    rows = spark.read.schema(ROW_SCHEMA).parquet(lake.deliveries)
    if ids is not None:
        rows = rows.join(ids.select("id").distinct(), "id", "left_semi")
    clean = rows.join(uploads.select("upload_id", "batch_id"), ["upload_id", "batch_id"], "left_semi")
    return dedup.to_ledger_rows(dedup.unique_rows(validation.clean_of(clean)), uploads)


def reconciliation(
    checked: DataFrame, rows: DataFrame, duplicates: DataFrame, appended: DataFrame
) -> DataFrame:
    """Per loadable upload: raw_rows = rejected + duplicated + already_loaded + appended."""
    per_upload = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.col("reason")).alias("rejected"),
    )
    dup = duplicates.groupBy("upload_id").agg(F.sum("copies").alias("duplicated"))
    app = appended.groupBy("upload_id").agg(F.count(F.lit(1)).alias("appended"))
    joined = (
        checked.select("upload_id", "file_name", "header_ok")
        .join(per_upload, "upload_id", "left")
        .join(dup, "upload_id", "left")
        .join(app, "upload_id", "left")
    )
    zero = F.lit(0).cast("long")
    raw = F.coalesce("raw_rows", zero)
    rejected = F.coalesce("rejected", zero)
    duplicated = F.coalesce("duplicated", zero).cast("long")
    appended_n = F.coalesce("appended", zero)
    return joined.select(
        "upload_id",
        "file_name",
        "header_ok",
        raw.alias("raw_rows"),
        rejected.alias("rejected"),
        duplicated.alias("duplicated"),
        (raw - rejected - duplicated - appended_n).alias("already_loaded"),
        appended_n.alias("appended"),
    )


def ingest(
    spark: SparkSession,
    uploads: DataFrame,
    lines: DataFrame,
    lake: Lake,
    *,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    batch_id: int | None = None,
    work_dir: str | None = None,
    contents: DataFrame | None = None,
) -> IngestResult:
    """Run the ingest over ``uploads`` and their ``lines`` into ``lake``.

    ``order`` names the columns that define arrival order (first delivery of
    an id wins). ``batch_id`` keys the quarantine and reconciliation
    partitions, so a retried batch replaces its own output; by default it
    follows from the set of uploads, so a replay replaces its own output too
    and runs over other uploads leave it alone. ``work_dir``
    holds the staged tables; a retry that passes the same folder reuses the
    decisions already staged there. ``contents`` (upload_id, content) holds the
    bytes to archive where the lines don't tell them, as with files."""
    work_dir = work_dir or lake.staging(f"run-{uuid.uuid4().hex}")
    finish_merge(spark, lake.ledger, work_dir)
    if batch_id is None:
        batch_id = uploads.agg(F.bit_xor(F.xxhash64("upload_id"))).first()[0] or 0

    if path_exists(spark, lake.withdrawn):
        uploads = uploads.join(withdrawn_uploads(spark, lake), "upload_id", "left_anti")
    checked = validation.header_check(manifest.landing_manifest(uploads), lines).cache()
    delivered = f"{lake.deliveries}/batch_id={batch_id}"
    rows = validation.classify(validation.csv_scan_checked(checked, lines))
    _write(rows, delivered, mode="overwrite")
    rows = spark.read.schema(rows.schema).parquet(delivered)

    rejects = validation.rejects_of(rows).withColumn("batch_id", F.lit(batch_id))
    latest = latest_upload_per_name(checked)
    clean = validation.clean_of(rows)
    duplicates = dedup.duplicate_keys(clean)
    unique = clean.join(duplicates.select("upload_id", "id"), ["upload_id", "id"], "left_anti")
    first = dedup.first_delivery(dedup.to_ledger_rows(unique, checked), order)
    staged = {}
    appended_path = f"{work_dir}/appended"
    # A decision staged by an earlier attempt of this batch may already be
    # partly in the ledger; a decision made now is checked against it already.
    resumed = path_exists(spark, f"{appended_path}/_SUCCESS")

    def stage_appended() -> None:
        candidates = stage(spark, first, f"{work_dir}/first")
        new = ledger.new_rows(candidates, ledger_table(spark, lake))
        staged["appended"] = stage(spark, new, appended_path)

    taken = checked.withColumn("batch_id", F.lit(batch_id)).select(*CHECKED_SCHEMA.names)
    archived = archive_content(latest, lines) if contents is None else latest.join(contents, "upload_id")

    # The side outputs and the rows to append depend only on the staged rows,
    # so they run as concurrent Spark jobs; each is an independent write.
    run_concurrently(
        lambda: write_partitioned(taken, lake.uploads, ["batch_id"]),
        lambda: write_partitioned(rejects, lake.quarantine, ["batch_id"]),
        lambda: replace_files(archived, latest, lake.archive, work_dir),
        lambda: replace_files(clean_rows_of_latest(latest, clean), latest, lake.clean, work_dir),
        stage_appended,
    )
    appended = staged["appended"]

    if resumed:
        # Rows of the earlier attempt may already have landed; append the rest.
        ledger.write_ledger(ledger.new_rows(appended, ledger_table(spark, lake)), lake.ledger, mode="append")
    else:
        ledger.write_ledger(appended, lake.ledger, mode="append")

    recon = reconciliation(checked, rows, duplicates, appended).withColumn(
        "batch_id", F.lit(batch_id)
    )
    write_partitioned(recon, lake.reconciliation, ["batch_id"])
    checked.unpersist()
    written = spark.read.schema(recon.schema).parquet(lake.reconciliation)
    return IngestResult(
        lake=lake,
        work_dir=work_dir,
        appended=appended,
        reconciliation=written.where(F.col("batch_id") == batch_id),
    )


def plan_reconciliation(
    uploads: DataFrame,
    lines: DataFrame,
    current_ledger: DataFrame,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    work_dir: str | None = None,
) -> DataFrame:
    """The per-upload account of an ingest of ``uploads`` into a ledger that
    holds ``current_ledger``, without changing the ledger or any output: the
    same steps as ``ingest`` (scan, classify, per-upload duplicates, first
    delivery, anti-join with the ledger). With ``work_dir`` the parsed rows
    are staged there once, so the later steps read them instead of parsing
    the text again."""
    checked = validation.header_check(manifest.landing_manifest(uploads), lines)
    rows = validation.classify(validation.csv_scan_checked(checked, lines))
    if work_dir:
        rows = stage(uploads.sparkSession, rows, f"{work_dir}/rows")
    clean = validation.clean_of(rows)
    duplicates = dedup.duplicate_keys(clean)
    unique = clean.join(duplicates.select("upload_id", "id"), ["upload_id", "id"], "left_anti")
    first = dedup.first_delivery(dedup.to_ledger_rows(unique, checked), order)
    appended = ledger.new_rows(first, current_ledger)
    return reconciliation(checked, rows, duplicates, appended)


def import_history(spark: SparkSession, history: DataFrame, lake: Lake) -> DataFrame:
    """Copy an existing ledger into the lake's ledger table, row for row."""
    ledger.write_ledger(history, lake.ledger, mode="errorifexists")
    return read_ledger(spark, lake.ledger)
