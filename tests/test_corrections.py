"""Corrections of a lake against lakes and models that never had the errors."""

import datetime as dt
import random
from decimal import Decimal

import pytest

import model
from test_ingest import HEADER, HISTORY, LINES, UPLOADS
from tillroll.operators import ledger
from tillroll.plans import ingest as run
from tillroll.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sources.lake import Lake


def rows(df, columns=LEDGER_COLUMNS):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def load(spark, lake, wanted):
    """Ingest the made-up uploads of the ingest tests whose number is ``wanted``."""
    lines = [(u, i + 1, text) for u in wanted for i, text in enumerate(LINES[u])]
    uploads = spark.createDataFrame([u for u in UPLOADS if u[0] in wanted], UPLOAD_SCHEMA)
    return run.ingest(spark, uploads, spark.createDataFrame(lines, LINE_SCHEMA), lake)


def new_lake(spark):
    lake = Lake.fresh(spark, "test-corrections")
    run.import_history(spark, spark.createDataFrame(HISTORY, LEDGER_SCHEMA), lake)
    return lake


def test_replacement_without_clean_rows_hides_older_ones(spark):
    lake = Lake.fresh(spark, "test-corrections")
    name, day = "retail_02_03_2023.csv", dt.datetime(2023, 3, 2)
    for number, texts in [(1, [HEADER, "a,SELL,Lamp,1,1.00,1.20"]), (2, [HEADER])]:
        uploads = spark.createDataFrame([(number, name, day + dt.timedelta(hours=number))], UPLOAD_SCHEMA)
        lines = [(number, i + 1, text) for i, text in enumerate(texts)]
        run.ingest(spark, uploads, spark.createDataFrame(lines, LINE_SCHEMA), lake)
        assert run.clean_table(spark, lake).count() == 2 - number


def history() -> list[tuple]:
    draw = random.Random(7)
    values = ["SELL", "BUY", "sell", None], ["Lamp", "lamp", "Émile", None], [1, 2, None], [Decimal("1.00"), None]
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    found = [
        (f"id{draw.randint(0, 15)}", *(draw.choice(v) for v in values), Decimal("2.00"), draw.choice(days)) for _ in range(80)
    ]
    return found + [found[0]] * 30 + [("ID1", *found[1][1:]), (" id1", *found[1][1:])]
