"""Field extraction and typing for raw delivery lines.

All functions return native Column expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latin1(raw: Column | str) -> Column:
    """Decode raw bytes as ISO-8859-1 (every byte is one character)."""
    return F.decode(F.col(raw) if isinstance(raw, str) else raw, "ISO-8859-1")


def cut_one_cr(text: Column | str) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)


def fixed_field(line: Column, start: int, width: int) -> Column:
    """Characters ``start`` (1-based) to ``start + width - 1``; empty past the end."""
    return F.substring(line, start, width)


def delimited_field(fields: Column, index: int) -> Column:
    """0-based field of a split line; null past the end."""
    return F.get(fields, index)


def text_or_null(text: Column) -> Column:
    """Trim spaces; an empty result becomes null."""
    return F.nullif(F.trim(text), F.lit(""))


def to_long(text: Column) -> Column:
    return F.trim(text).try_cast("bigint")


def to_int(text: Column) -> Column:
    return F.trim(text).try_cast("int")


def to_double(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def area_code(summary_level: Column, *codes: Column) -> Column:
    """Stable area key: 3-digit summary level, then the geographic codes.

    Missing codes contribute empty text, so the same area gets the same key
    in every census year.
    """
    parts = [F.lpad(summary_level.cast("string"), 3, "0")]
    parts.extend(F.coalesce(c, F.lit("")) for c in codes)
    return F.concat(*parts)


def file_key(path: Column) -> Column:
    """Base name of a path or link up to its first dot (``ab00001.upl.zip`` -> ``ab00001``)."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)
