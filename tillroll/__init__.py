"""tillroll: ingest and report on a supermarket's transaction feed with Spark.

Uploaded CSV files are validated, cleaned and appended to a date-partitioned
Parquet ledger, and the ledger is reported on with built-in DataFrame
operations. The package is organised by role:

* ``functions`` - column expressions (CSV field splitting, number parsing,
  file-name dates, signed amounts).
* ``sources`` - reading the landing tables, landing folders and the lake.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - jobs that read tables, run operators and write outputs.
* ``streaming`` - Structured Streaming versions of the ingest and reports.
"""

__version__ = "0.1.0"
