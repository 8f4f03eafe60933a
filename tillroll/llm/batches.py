"""Shared helpers: Arrow batches in and out of Python, and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.lake import fresh_folder


# Texts that a task copies out of an Arrow batch at once.
COPIED_TEXTS = 500


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a string column as UTF-8 bytes, without decoding them. They are
    copied a few at a time, so a batch of long texts isn't held twice."""
    for start in range(0, len(column), COPIED_TEXTS):
        yield from column.slice(start, COPIED_TEXTS).cast(pa.binary()).to_pylist()


def add_columns(
    df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list]
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from each Arrow batch.

    ``columns`` names and types them, as in ``"n long, kept boolean"``, and
    ``compute`` returns one sequence for each. A column of ``df`` that has the
    name of a new column gives way to it."""
    fields = T.StructType.fromDDL(columns)
    new = {name.lower() for name in fields.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    keep = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    types = list(to_arrow_schema(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                pa.array(values, type=field.type)
                for values, field in zip(compute(batch), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + made,
                names=[f.name for f in kept] + [f.name for f in types],
            )

    return df.mapInArrow(run, T.StructType(kept + list(fields)))


def set_apart(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` as (text, row), with all other columns inside ``row``, and the
    columns that make up ``df`` again. What is added in between can't clash."""
    packed = df.select("text", F.struct(*[F.col(c) for c in df.columns if c != "text"]).alias("row"))
    return packed, [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in df.columns]


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it
    back: later steps start from the files, also after lost executors."""
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
