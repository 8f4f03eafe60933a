"""Where an ingest writes: the ledger, the archive, the quarantine and friends.

All locations live under one root folder. Jobs that need a scratch or output
root and are given none take a fresh folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), never a machine-local one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, ORIGIN


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_root(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a metadata call only)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when the glob ``pattern`` matches at least one path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    return found is not None and len(found) > 0


@dataclass(frozen=True)
class Lake:
    """Table locations under one root.

    ``base`` lists read-only Parquet snapshots that are part of the ledger
    (an existing ledger the lake grows from); new rows are only ever written
    to the lake's own ``ledger`` table, so the snapshot is never copied."""

    root: str
    base: tuple[str, ...] = ()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake", base: tuple[str, ...] = ()) -> "Lake":
        return cls(fresh_folder(spark, label), tuple(base))

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def uploads(self) -> str:
        """Every upload ever taken in, by run."""
        return f"{self.root}/uploads"

    @property
    def deliveries(self) -> str:
        """The parsed rows of every upload, by run."""
        return f"{self.root}/deliveries"

    @property
    def withdrawn(self) -> str:
        """Uploads taken back."""
        return f"{self.root}/withdrawn"

    @property
    def reconciliation(self) -> str:
        return f"{self.root}/reconciliation"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"


ORIGIN_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, ORIGIN])


def merged_path(ledger: str) -> str:
    """Where a merge of the files of ``ledger`` keeps its dates until it has ended."""
    return f"{ledger}_merged"


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The ledger table at ``path``; an absent table reads as empty. The dates of a
    merge of files that was stopped are read from the merge's own table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).select(*schema.names)
    if path_exists(spark, merged_path(path)):
        merged = spark.read.schema(schema).parquet(merged_path(path)).select(*schema.names)
        dates = merged.select("transaction_date").distinct()
        rows = rows.join(dates, "transaction_date", "left_anti").select(*schema.names).unionByName(merged)
    return rows


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table at ``path``; an absent table reads as empty."""
    return read_rows(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def read_origins(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's own ledger rows with the ``upload_id`` each was taken from."""
    return read_rows(spark, lake.ledger, ORIGIN_SCHEMA)


def withdrawn_uploads(spark: SparkSession, lake: Lake) -> DataFrame:
    """(upload_id) of the uploads taken back."""
    schema = T.StructType([ORIGIN])
    if not path_exists(spark, lake.withdrawn):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(lake.withdrawn).distinct()


def ledger_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """The whole ledger of ``lake``: its base snapshots plus its own table."""
    ledger = read_ledger(spark, lake.ledger)
    for path in lake.base:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS).unionByName(ledger)
    return ledger
