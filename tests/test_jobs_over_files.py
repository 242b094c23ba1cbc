"""The file job over real folders, damaged files included.  All contents are
made up for these tests."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from sparkscrub.operators.tokens import cost

CSV = "ID;Estado;Categoría\n007;Abierto;TI > Redes > VPN\n8;Cerrado;TI\n"


def _replaced(data: bytes, name: str, change) -> bytes:
    """A workbook with one of its parts changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for part in old.namelist():
            new.writestr(part, change(old.read(part)) if part == name else old.read(part))
    return out.getvalue()


def test_cost_is_rounded_once(spark):
    df = spark.createDataFrame([(33_333, 0.00015), (25_000, 0.005), (10, None)], "t long, p double")
    assert [str(r[0]) for r in df.select(cost(F.col("t"), F.col("p"))).collect()] == ["0.00", "0.13", "0.00"]
