"""Spark plans against their reference SQL, run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from conftest import tables

from sparkscrub.plans import columns, exports, reports, tickets, token_reports

CASES = {
    "duplicate_count": (reports.duplicate_count, reports.DUPLICATE_COUNT_SQL),
    "dedup_keep_first": (reports.dedup_keep_first, reports.DEDUP_KEEP_FIRST_SQL),
    "dedup_mark": (reports.dedup_mark, reports.DEDUP_MARK_SQL),
    "dedup_keep_latest": (reports.dedup_keep_latest, reports.DEDUP_KEEP_LATEST_SQL),
    "id_collisions": (reports.id_collisions, reports.ID_COLLISIONS_SQL),
    "strip_leading_zeros": (columns.strip_leading_zeros, columns.STRIP_LEADING_ZEROS_SQL),
    "to_isoformat": (columns.to_isoformat, columns.TO_ISOFORMAT_SQL),
    "trim": (columns.trim, columns.TRIM_SQL),
    "remove_pattern": (columns.remove_pattern, columns.REMOVE_PATTERN_SQL),
    "remove_pattern_keep_spacing": (columns.remove_pattern_keep_spacing, columns.REMOVE_PATTERN_KEEP_SPACING_SQL),
    "regex_extract": (columns.regex_extract, columns.REGEX_EXTRACT_SQL),
    "regex_extract_named_group": (columns.regex_extract_named_group, columns.REGEX_EXTRACT_NAMED_GROUP_SQL),
    "split_by": (columns.split_by, columns.SPLIT_BY_SQL),
    "split_by_rest": (columns.split_by_rest, columns.SPLIT_BY_REST_SQL),
    "reencode_to_latin1": (columns.reencode_to_latin1, columns.REENCODE_TO_LATIN1_SQL),
    "cast_type": (columns.cast_type, columns.CAST_TYPE_SQL),
    "null_tokens_to_null": (tickets.null_tokens_to_null, tickets.NULL_TOKENS_TO_NULL_SQL),
    "flatten_cells": (token_reports.flatten_cells, token_reports.FLATTEN_CELLS_SQL),
    "scan_multi_source": (exports.scan_multi_source, exports.SCAN_MULTI_SOURCE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, (names, columns)
    return sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    folder = tables(scale)
    df = query(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    expected = duckdb_rows(folder, sql, df.columns)
    assert len(got) == len(expected)
    assert got == expected
