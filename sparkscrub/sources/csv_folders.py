"""Folders of CSV exports as one table, whatever the size of a file.

A huge file is read by many tasks, as lines.  Line breaks may stand inside
quotes, so a task cannot tell by itself whether its part of a file begins within
a record.  A first pass therefore finds, for both cases, where each part ends and
how many records start in it; taken in order, these facts tell how every part
begins.  The second pass puts lines together to records, and only records that
lie across two parts are shuffled.  Spark's own CSV parser then splits them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.operators.joins import BROADCAST_MAX_ROWS, attach
from sparkscrub.session import saved, ship_package
from sparkscrub.sinks.csv_out import READ_OPTIONS
from sparkscrub.sources.csv_files import DELIMITERS

#: Records handed to Spark at once.
ROWS_AT_ONCE = 20_000

_TO_CLOSING_QUOTE = re.compile(r'(?:[^"]+|"")*+"')
_BLANK = ("", "\r")


def ends_inside(line: str, inside: bool, delimiter: str) -> bool:
    """Whether quotes are open after ``line``, if they are (``inside``) or are not
    before it.  Quotes open only at the start of a field."""
    place = 0
    while True:
        if inside:
            closing = _TO_CLOSING_QUOTE.match(line, place)
            if closing is None:
                return True
            place = closing.end()
        elif line.startswith('"'):
            place, inside = 1, True
            continue
        opening = line.find(delimiter + '"', place)
        if opening < 0:
            return False
        place, inside = opening + 2, True


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a file, and for a start outside and inside of quotes:
    whether quotes are open at its end, and the records that start in it."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for file, part, delimiter, line in zip(*(batch.column(c).to_pylist() for c in ("file_path", "part", "delimiter", "line"))):
            state = found.setdefault((file, part), [False, True, 0, 0])
            for k in (0, 1):
                state[2 + k] += not state[k] and line not in _BLANK
                if '"' in line:
                    state[k] = ends_inside(line, state[k], delimiter)
    if found:
        columns = zip(*((*key, *state) for key, state in found.items()))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["file_path", "part", "open_0", "open_1", "records_0", "records_1"])


def _starts(parts: pd.DataFrame) -> pd.DataFrame:
    """How each part of one file begins: within a record or not, and the number of
    the next record."""
    rows, inside, number = [], False, 0
    for part in parts.sort_values("part").itertuples():
        rows.append((part.file_path, part.part, inside, number))
        number += part.records_1 if inside else part.records_0
        inside = part.open_1 if inside else part.open_0
    return pd.DataFrame(rows, columns=["file_path", "part", "inside", "number"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered records; ``whole`` is false for the pieces of one that lies
    across parts of a file."""

    def lines() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("file_path", "part", "delimiter", "line", "inside", "number")))

    def records() -> Iterator[tuple]:
        key, inside, number, begun, text = None, False, 0, True, []
        for file, part, delimiter, line, starts_inside, first in lines():
            if (file, part) != key:
                if text:
                    yield (*key, number - 1, "\n".join(text), False)
                key, inside, number, begun, text = (file, part), starts_inside, first, not starts_inside, []
            if not inside:
                if line in _BLANK:
                    continue
                number, begun = number + 1, True
            text.append(line)
            if '"' in line:
                inside = ends_inside(line, inside, delimiter)
            if not inside:
                yield file, part, number - 1, "\n".join(text).removesuffix("\r"), begun
                text = []
        if text:
            yield (*key, number - 1, "\n".join(text), False)

    rows = records()
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*some))), ["file_path", "part", "line_no", "record", "whole"])


def _attach_in_order(lines: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``lines`` with the few facts on their file or part.  Lines stay in order:
    either nothing is shuffled, or every part is sorted again."""
    if facts.count() <= BROADCAST_MAX_ROWS:
        return lines.join(F.broadcast(facts), keys)
    return lines.join(facts, keys).repartition("file_path", "part").sortWithinPartitions("file_path", "part", "at")


def _delimiter(header: Column) -> Column:
    """The delimiter that a header line uses most, the first one if in doubt."""
    uses = lambda d: F.length(header) - F.length(F.replace(header, F.lit(d), F.lit("")))
    ranked = F.array(*(F.struct(uses(d).alias("n"), F.lit(-k).alias("rank"), F.lit(d).alias("delimiter")) for k, d in enumerate(DELIMITERS)))
    return F.array_max(ranked)["delimiter"]


def read_records(spark: SparkSession, folders: list[str], pattern: str = "*.csv") -> DataFrame:
    """``file_path``, ``line_no`` (0 for the header), ``record`` (its text) and
    ``delimiter`` of every record in the CSV files in or below ``folders``, which
    are those whose names fit ``pattern``."""
    ship_package(spark)
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(folders)
    start = F.col("_metadata.file_block_start")
    line = F.when((start == 0) & F.col("value").startswith("﻿"), F.substring("value", 2, 2**31 - 1)).otherwise(F.col("value"))
    lines = text.select(F.col("_metadata.file_path").alias("file_path"), start.alias("part"), F.monotonically_increasing_id().alias("at"), line.alias("line"))
    headers = lines.where("part = 0").groupBy("file_path").agg(F.min_by("line", "at").alias("header"))
    delimiters = saved(headers.select("file_path", _delimiter(F.col("header")).alias("delimiter")), "csv_delimiters")
    lines = _attach_in_order(lines, delimiters, ["file_path"])
    parts = lines.mapInArrow(_parts, "file_path string, part long, open_0 boolean, open_1 boolean, records_0 long, records_1 long")
    starts = saved(parts.groupBy("file_path").applyInPandas(_starts, "file_path string, part long, inside boolean, number long"), "csv_parts")
    found = _attach_in_order(lines, starts, ["file_path", "part"]).mapInArrow(_records, "file_path string, part long, line_no long, record string, whole boolean")
    found = saved(found, "csv_records")
    across = found.where("not whole").groupBy("file_path", "line_no").agg(F.expr("listagg(record, '\n') within group (order by part)").alias("record"))
    records = found.where("whole").select("file_path", "line_no", "record").unionAll(across)
    return attach(records, delimiters, ["file_path"], "inner")


def _cells(width: int) -> Column:
    """The fields of a record as an array of ``width`` texts."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.lit(None)
    for delimiter in DELIMITERS:
        options = {k: str(v) for k, v in (READ_OPTIONS | {"sep": delimiter, "mode": "PERMISSIVE", "header": False}).items()}
        parsed = F.when(F.col("delimiter") == delimiter, F.from_csv("record", schema, options)).otherwise(parsed)
    return F.array(*(parsed[f"c{i}"] for i in range(width)))


def read_csv_folders(spark: SparkSession, folders: list[str], headers: list[str], pattern: str = "*.csv") -> DataFrame:
    """Every record of the CSV files named as ``pattern`` in or below ``folders``: ``file_path``,
    ``line_no`` (its position after the header, from 1) and a column for each
    of ``headers``, NULL where a file lacks it.  A repeated header binds its first
    column.

    Files are UTF-8, and records end with ``\\n`` or ``\\r\\n``.  Only an empty
    field without quotes is NULL; any other text is unchanged."""
    records = read_records(spark, folders, pattern)
    first = records.where("line_no = 0")
    fields = F.length("record") - F.length(F.replace("record", F.col("delimiter"), F.lit(""))) + 1
    width = first.agg(F.max(fields)).first()[0] or 1
    names = first.withColumn("cells", _cells(width))
    names = names.select("file_path", F.array(*(F.array_position("cells", F.lit(h)).cast("int") for h in headers)).alias("places"))
    rows = attach(records.where("line_no > 0"), saved(names, "csv_headers"), ["file_path"], "inner").withColumn("cells", _cells(width))
    cell = lambda k: F.expr(f"get(cells, places[{k}] - 1)")
    return rows.select("file_path", "line_no", *(cell(k).alias(h) for k, h in enumerate(headers)))
