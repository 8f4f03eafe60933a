"""Jobs over the landing tables (``upload_files`` and ``landing_lines``).

They expose each validation stage of the ingest on its own - the manifest,
the header check, the CSV scan, rejects, typed rows, duplicates and the
loadable batch - plus upload monitoring reports. The ``*_SQL`` constants are
the same results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, dedup, ledger, manifest, quality, validation
from tillroll.plans import ingest as run
from tillroll.sources import tables
from tillroll.sources.lake import Lake, fresh_folder


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload with its business date, CSV suffix test and loadability."""
    return manifest.landing_manifest(tables.uploads(spark, tables_dir))


_DATE_IN_NAME = "'^[^_]*_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})'"

MANIFEST_SQL = f"""
WITH parsed AS (
  SELECT upload_id, file_name, uploaded_at,
         CASE WHEN regexp_matches(file_name, {_DATE_IN_NAME}) THEN
           CAST(try_strptime(regexp_extract(file_name, {_DATE_IN_NAME}, 3) || '-' ||
                             lpad(regexp_extract(file_name, {_DATE_IN_NAME}, 2), 2, '0') || '-' ||
                             lpad(regexp_extract(file_name, {_DATE_IN_NAME}, 1), 2, '0'), '%Y-%m-%d') AS DATE)
         END AS business_date,
         suffix(file_name, '.csv') AS is_csv
  FROM upload_files)
SELECT upload_id, file_name, uploaded_at, business_date, is_csv,
       is_csv AND business_date IS NOT NULL AS loadable
FROM parsed
"""

LANDING_MANIFEST_SQL = MANIFEST_SQL


def late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable uploads that arrived two or more days after their business date."""
    return manifest.late_uploads(tables.uploads(spark, tables_dir))


LATE_UPLOADS_SQL = f"""
WITH m AS ({MANIFEST_SQL})
SELECT upload_id, file_name, business_date, uploaded_at,
       CAST(CAST(uploaded_at AS DATE) - business_date AS INTEGER) AS lag_days
FROM m WHERE loadable AND CAST(uploaded_at AS DATE) - business_date >= 2
"""


def uploads_per_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date: uploads, late uploads and distinct names."""
    return manifest.uploads_per_business_day(tables.uploads(spark, tables_dir))


UPLOADS_PER_BUSINESS_DAY_SQL = f"""
WITH m AS ({MANIFEST_SQL})
SELECT business_date, count(*) AS uploads,
       count(*) FILTER (WHERE CAST(uploaded_at AS DATE) - business_date >= 2) AS late_uploads,
       count(DISTINCT file_name) AS distinct_names
FROM m WHERE loadable GROUP BY business_date
"""


def approx_upload_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of upload delay in hours."""
    return approx.approx_upload_lag_quantiles(tables.uploads(spark, tables_dir))


def replaced_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads reusing an earlier upload's name, and whether the bytes are the same."""
    ranged = manifest.uploads_in_ranges(tables.uploads(spark, tables_dir))
    ranged = run.stage(spark, ranged, fresh_folder(spark, "upload-ranges"))
    return manifest.replaced_uploads(ranged, tables.lines(spark, tables_dir))


REPLACED_UPLOADS_SQL = """
WITH pairs AS (
  SELECT upload_id, file_name,
         lag(upload_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS previous_upload_id
  FROM upload_files),
replaced AS (SELECT * FROM pairs WHERE previous_upload_id IS NOT NULL),
cur AS (SELECT r.upload_id, l.line_no, l.line_text FROM replaced r JOIN landing_lines l ON l.upload_id = r.upload_id),
prev AS (SELECT r.upload_id, l.line_no, l.line_text FROM replaced r JOIN landing_lines l ON l.upload_id = r.previous_upload_id),
diff AS (
  SELECT coalesce(cur.upload_id, prev.upload_id) AS upload_id, count(*) AS n
  FROM cur FULL OUTER JOIN prev ON cur.upload_id = prev.upload_id AND cur.line_no = prev.line_no
  WHERE cur.line_text IS DISTINCT FROM prev.line_text GROUP BY 1)
SELECT r.upload_id, r.file_name, r.previous_upload_id, diff.n IS NULL AS same_bytes
FROM replaced r LEFT JOIN diff ON diff.upload_id = r.upload_id
"""


def schema_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loadable upload: whether the header holds exactly the six columns."""
    return validation.schema_contract(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of well-formed uploads split into the six named text fields."""
    return validation.csv_scan(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned rows that fail a rule, with the first failing reason, as written
    to a new quarantine table."""
    rejects = validation.reject_rows(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))
    return run.stage(spark, rejects, Lake.fresh(spark, "rejects").quarantine)


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned rows that pass, cast to the clean transaction types."""
    return validation.coerce_types(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and affected uploads per reason."""
    rejects = validation.reject_rows(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))
    return validation.reject_reason_summary(rejects)


def drop_duplicated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of an id repeated within one upload, with the copy count. The
    ids are counted and then looked up, so the parsed rows are staged."""
    clean = coerce_types(spark, tables_dir).select("upload_id", "line_no", "id")
    return dedup.duplicated_rows(run.stage(spark, clean, fresh_folder(spark, "clean-ids")))


def loadable_batch(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Every loadable upload's batch with its arrival columns: one row per
    (upload_id, id), validated, cast, per-upload duplicates dropped, dated."""
    checked = validation.header_check(manifest.landing_manifest(uploads), lines)
    clean = validation.clean_of(validation.classify(validation.csv_scan_checked(checked, lines)))
    return dedup.to_ledger_rows(dedup.unique_rows(clean), checked)


def transform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable upload's batch: validated, cast, deduplicated, dated and renamed.

    The lines are parsed once into a new lake, which also gets the clean rows of
    each upload, before duplicates are dropped, by business date and file name,
    and the rejected rows in its quarantine."""
    lake = Lake.fresh(spark, "batches")
    uploads, lines = tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir)
    checked = validation.header_check(manifest.landing_manifest(uploads), lines)
    rows = run.stage(spark, validation.classify(validation.csv_scan_checked(checked, lines)), lake.deliveries)
    clean = validation.clean_of(rows)
    date = F.col("business_date")
    files = checked.select(
        "upload_id", F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"), "file_name"
    )
    run.run_concurrently(
        lambda: run.stage(spark, validation.rejects_of(rows), lake.quarantine),
        lambda: run.write_file_folders(clean.join(files, "upload_id"), lake.clean),
    )
    return _batch_columns(dedup.to_ledger_rows(dedup.unique_rows(clean), checked))


def _parsed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as a plan that writes nothing."""
    return _batch_columns(loadable_batch(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir)))


def _batch_columns(batch: DataFrame) -> DataFrame:
    return batch.select(
        "upload_id",
        "id",
        "category",
        "name",
        "quantity",
        "amount_excl_tax",
        "amount_inc_tax",
        "transaction_date",
    )


def history_ids_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows whose id is already in the ledger, and whether values match."""
    return quality.history_ids_redelivered(
        _parsed_batch(spark, tables_dir), tables.history(spark, tables_dir)
    )


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered with differing values across uploads and the ledger."""
    return quality.conflicting_ids(_parsed_batch(spark, tables_dir), tables.history(spark, tables_dir))



def quarantine_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected row with its upload's file name and business date, so the
    sender of a file can be told which lines to fix and why."""
    uploads = tables.uploads(spark, tables_dir)
    rejects = validation.reject_rows(uploads, tables.lines(spark, tables_dir))
    names = manifest.landing_manifest(uploads).select("upload_id", "file_name", "business_date")
    return rejects.join(names, "upload_id").select(
        "upload_id", "file_name", "business_date", "line_no", "id", "reason"
    )


def new_ids_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows an ingest of every upload would append, without writing: the
    first delivery of each id in arrival order, for ids the existing ledger
    lacks, with the upload that delivered it."""
    uploads = tables.uploads(spark, tables_dir)
    batch = loadable_batch(uploads, tables.lines(spark, tables_dir))
    first = run.stage(spark, dedup.first_delivery(batch), fresh_folder(spark, "first-deliveries"))
    new = ledger.new_rows(first, tables.history(spark, tables_dir))
    return new.select("upload_id", "id", "category", "name", "quantity", "amount_excl_tax", "amount_inc_tax", "transaction_date")


def require_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loadable batch passed through the load guard, which fails the job if
    a row lacks its id or transaction date."""
    return ledger.guard_keys(_parsed_batch(spark, tables_dir))


def upload_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and data lines per hour of arrival: the landing folder's load."""
    return manifest.upload_volume_by_hour(tables.uploads(spark, tables_dir), tables.lines(spark, tables_dir))


UPLOAD_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', uploaded_at) AS arrival_hour, count(*) AS uploads,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS data_lines
FROM upload_files
LEFT JOIN (SELECT upload_id, count(*) AS n FROM landing_lines WHERE line_no > 1 GROUP BY 1) USING (upload_id)
GROUP BY 1
"""


def reject_rate_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and duplicated data rows per store and till, to find the senders
    whose files need fixing."""
    lines = tables.lines(spark, tables_dir)
    checked = validation.header_check(manifest.landing_manifest(tables.uploads(spark, tables_dir)), lines)
    rows = validation.classify(validation.csv_scan_checked(checked, lines))
    return quality.reject_rate_by_sender(checked, rows, tables.read_table(spark, tables_dir, "upload_senders"))
