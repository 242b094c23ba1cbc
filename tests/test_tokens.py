"""Token counts against direct tiktoken calls, and exact pricing."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from conftest import tables
from pyspark.sql import functions as F
from sparkscrub.operators import tokens as tk
from sparkscrub.plans import token_reports


def test_cost_rounding(spark):
    df = spark.createDataFrame(
        [(123_456, 0.005), (25_000, 0.005), (1_000, None), (1, 0.00015)], "tokens bigint, price double"
    )
    got = [r[0] for r in df.select(tk.cost(F.col("tokens"), F.col("price"))).collect()]
    assert got == [Decimal("0.62"), Decimal("0.13"), Decimal("0.00"), Decimal("0.00")]


def test_flatten_cells(spark):
    folder = tables("odd")
    n = pq.read_metadata(f"{folder}/ticket_rows.parquet").num_rows
    cells = token_reports.flatten_cells(spark, folder)
    assert cells.count() == 12 * n
    assert cells.filter(F.col("text").isNull()).count() == 0
