"""Byte decoding helpers.

Spark's ``decode`` raises on malformed input, knows only a few charsets and
reads BOM-less UTF-16 as big-endian, so decoding that must drop bad bytes
and follow Python's codecs runs as a vectorised (Arrow) pandas UDF.  Only the
per-value codec call is Python; Spark schedules and partitions the work.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkscrub.functions.text import ColumnOrName, keep_encodable


def _ship() -> None:
    from pyspark.sql import SparkSession

    from sparkscrub.session import ship_package

    ship_package(SparkSession.getActiveSession() or SparkSession.builder.getOrCreate())


def _norm_codec(name: str | None, default: str) -> str | None:
    if name is None:
        name = default
    try:
        return codecs.lookup(name).name
    except LookupError:
        return None


def decode_bytes(data: bytes | None, encoding: str | None, default: str = "utf-16") -> str | None:
    """Decode ``data`` with ``encoding`` (``default`` when NULL), dropping bad bytes.

    UTF-16 takes its byte order from a leading byte-order mark, which is not
    part of the text, and is little-endian without one.  Characters that
    UTF-8 cannot hold (lone surrogates) are dropped.  An unknown codec gives
    NULL.
    """
    if data is None:
        return None
    codec = _norm_codec(encoding, default)
    if codec is None:
        return None
    raw = bytes(data)
    if codec == "utf-16":
        if raw[:2] == b"\xff\xfe":
            text = raw[2:].decode("utf-16-le", errors="ignore")
        elif raw[:2] == b"\xfe\xff":
            text = raw[2:].decode("utf-16-be", errors="ignore")
        else:
            text = raw.decode("utf-16-le", errors="ignore")
    else:
        text = raw.decode(codec, errors="ignore")
    return text.encode("utf-8", errors="ignore").decode("utf-8")


@F.pandas_udf(StringType())
def _decode_udf(data: pd.Series, encoding: pd.Series) -> pd.Series:
    return pd.Series(
        [decode_bytes(d, e) for d, e in zip(data, encoding)], index=data.index, dtype=object
    )


def reencode(c: ColumnOrName, from_enc: ColumnOrName | str = "utf-16", to_enc: str = "utf-8") -> Column:
    """Bytes decoded from ``from_enc`` (a codec name, or a column of names,
    NULL meaning UTF-16); text only loses what ``to_enc`` cannot hold.

    A string input is not decoded again (``from_enc`` applies to bytes only);
    Spark drops the decoding step when it sees the column's type.
    """
    _ship()
    col = F.col(c) if isinstance(c, str) else c
    enc = from_enc if isinstance(from_enc, Column) else F.lit(from_enc)
    text = F.when(F.typeof(col) == "binary", _decode_udf(col.cast("binary"), enc.cast("string"))).otherwise(col.cast("string"))
    return keep_encodable(text, to_enc)


def reencode_text(c: ColumnOrName, to_enc: str = "utf-8") -> Column:
    """For text input: keep only the characters ``to_enc`` can hold."""
    return keep_encodable(c, to_enc)


def _c1_passthrough(err: UnicodeDecodeError) -> tuple[str, int]:
    # The five bytes Windows-1252 leaves undefined read as the C1 control
    # characters of the same value, as web browsers do.
    return "".join(chr(b) for b in err.object[err.start : err.end]), err.end


codecs.register_error("sparkscrub-c1", _c1_passthrough)


def sniff_text(data: bytes) -> tuple[str, str]:
    """(encoding, text) of a text file: UTF-16 by byte-order mark, else UTF-8
    if valid (a UTF-8 mark removed), else Windows-1252."""
    if data[:2] == b"\xff\xfe":
        return "utf-16-le", data[2:].decode("utf-16-le", errors="replace")
    if data[:2] == b"\xfe\xff":
        return "utf-16-be", data[2:].decode("utf-16-be", errors="replace")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "cp1252", data.decode("cp1252", errors="sparkscrub-c1")
    if text.startswith("\ufeff"):
        text = text[1:]
    return "utf-8", text


@F.pandas_udf(StringType())
def _sniff_udf(data: pd.Series) -> pd.Series:
    return pd.Series([sniff_text(bytes(d))[1] if d is not None else None for d in data], index=data.index, dtype=object)


def decode_text_file(content: ColumnOrName) -> Column:
    """Struct ``(encoding, text)`` of a text file's bytes (see :func:`sniff_text`).
    Whoever takes only the encoding sends no file to Python."""
    _ship()
    col = F.col(content) if isinstance(content, str) else content
    encoding = F.when(F.startswith(col, F.lit(b"\xff\xfe")), "utf-16-le").when(F.startswith(col, F.lit(b"\xfe\xff")), "utf-16-be")
    encoding = encoding.when(F.is_valid_utf8(col.cast("string")), "utf-8").when(col.isNotNull(), "cp1252")
    return F.struct(encoding.alias("encoding"), _sniff_udf(col).alias("text"))
