"""Decoding, validation and parsing of geography and count lines.

Where the lines come from:

* 2000: ZIP archives; ``xxgeo.upl`` members hold fixed-width geography,
  ``xx00001.upl`` members hold comma-delimited segment-1 lines.
* 2010: ``geo_lines`` (fixed-width, 500 characters) and ``count_lines``
  (comma-delimited segments 1 and 2).
* 2020: ``geo_lines`` (``|``-delimited, 97 fields) and ``count_lines``
  (``|``-delimited segments 1 to 3).

A line is *kept* when it has the layout's exact shape: 500 characters for
fixed-width geography, 97 fields for 2020 geography, and for count lines the
segment's field count with every count cell made of digits.  Everything else
is rejected with a reason (see ``decennial.plans.quality.rejected_lines``).  The same delivery can
arrive more than once, so identical kept lines count once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.fields import (
    cut_one_cr,
    delimited_field,
    fixed_field,
    latin1,
    text_or_null,
    to_double,
    to_int,
    to_long,
)
from decennial.session import materialize
from decennial.sources.archives import GEO_MEMBER, SEGMENT1_MEMBER, member_lines
from decennial.sources.tables import Deliveries

GEO_COLUMNS = ("year", "state", "logrecno", "summary_level", "region", "division",
               "state_code", "county", "cousub", "tract", "block_group", "block", "base_name",
               "name", "pop100", "hu100", "land_area", "water_area", "latitude", "longitude")
PROVENANCE = ("source_path", "loaded_at", "line_no")
# Shuffle key of geography and count rows.  Each year's rows come from their
# own scan with the year as a constant, so (state, logrecno) is the key that
# survives planning; it spreads even a dominant jurisdiction by record number.
SHUFFLE_KEY = ("state", "logrecno")


# ---------------------------------------------------------------- raw text

def geo_text(d: Deliveries, year: int) -> DataFrame:
    """Geography lines of one year as text with provenance.

    Columns: year, source_path, loaded_at, line_no, text.  Line files are read
    as ISO-8859-1 with one trailing CR removed; archive members are split at
    line feeds with the carriage returns of the ending removed.
    """
    if year == 2000:
        lines = member_lines(d.archives, GEO_MEMBER)
        return lines.select(
            F.lit(2000).alias("year"), F.col("path").alias("source_path"),
            F.col("fetched_at").alias("loaded_at"), "line_no",
            F.rtrim("line", F.lit("\r")).alias("text"))
    return (d.geo_lines.where(F.col("census_year") == year)
            .select(F.col("census_year").alias("year"), "source_path", "loaded_at", "line_no",
                    cut_one_cr(latin1("line")).alias("text")))


def count_text(d: Deliveries, year: int, segment: int) -> DataFrame:
    """Count lines of one year and segment as text, one trailing CR removed.

    Columns: year, segment, source_path, loaded_at, line_no, text.
    """
    if year == 2000:
        if segment != 1:
            raise ValueError("2000 deliveries carry segment 1 only")
        lines = member_lines(d.archives, SEGMENT1_MEMBER)
        return lines.select(
            F.lit(2000).alias("year"), F.lit(1).alias("segment"),
            F.col("path").alias("source_path"), F.col("fetched_at").alias("loaded_at"),
            "line_no", cut_one_cr("line").alias("text"))
    return (d.count_lines
            .where((F.col("census_year") == year) & (F.col("segment") == segment))
            .select(F.col("census_year").alias("year"), "segment", "source_path", "loaded_at",
                    "line_no", cut_one_cr("line").alias("text")))


# ---------------------------------------------------------------- shapes

def count_line_pattern(year: int, segment: int) -> str:
    """Regex matched by a kept count line: exact field count, digit-only counts."""
    sep = re.escape(L.segment_separator(year))
    cells = L.segment_field_count(segment) - len(L.SEGMENT_ID_FIELDS)
    ids = len(L.SEGMENT_ID_FIELDS)
    # Possessive (``++``): a cell ends only at its separator, so no way back is kept for it.
    return f"^(?:[^{sep}]*+{sep}){{{ids}}}+[0-9]++(?:{sep}[0-9]++){{{cells - 1}}}+\\z"


def is_kept_geo(text: Column, year: int) -> Column:
    if year == L.DELIMITED_YEAR:
        return F.size(F.split(text, r"\|", -1)) == L.GEO_FIELD_COUNT_2020
    return F.length(text) == L.GEO_LINE_LENGTH


# ---------------------------------------------------------------- geography

def _geo_field(text: Column, fields: Column | None, name: str) -> Column:
    fixed, index = L.GEO_FIELDS[name]
    if fields is not None:
        return delimited_field(fields, index)
    if fixed is None:
        return F.lit(None).cast("string")
    return fixed_field(text, *fixed)


def parse_geo(lines: DataFrame, year: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept geography lines of one year as typed columns (``GEO_COLUMNS``).

    ``keep`` names extra input columns to carry along (e.g. provenance).
    """
    text = F.col("text")
    kept = lines.where(is_kept_geo(text, year))
    fields = F.split(text, r"\|", -1) if year == L.DELIMITED_YEAR else None
    if fields is not None:
        kept = kept.withColumn("_fields", fields)
        fields = F.col("_fields")
    typed = []
    for name in GEO_COLUMNS[1:]:
        raw = _geo_field(text, fields, name)
        if name in L.GEO_INT:
            typed.append(to_int(raw).alias(name))
        elif name in L.GEO_LONG:
            typed.append(to_long(raw).alias(name))
        elif name in L.GEO_DOUBLE:
            typed.append(to_double(raw).alias(name))
        else:
            typed.append(text_or_null(raw).alias(name))
    return kept.select(F.lit(year).alias("year"), *typed,
                       F.xxhash64(text).alias("line_hash"), *keep)


def geography_lines(d: Deliveries, years=L.CENSUS_YEARS, keep=PROVENANCE) -> DataFrame:
    """Every kept geography line of ``years`` with provenance, copies included."""
    parts = [parse_geo(geo_text(d, y), y, keep) for y in years]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def geography(d: Deliveries, years=L.CENSUS_YEARS,
              levels: tuple[int, ...] | None = None) -> DataFrame:
    """Kept geography lines, identical lines counted once (``GEO_COLUMNS``).

    Identity is the parsed record plus a 64-bit hash of the full line, so the
    de-duplicating shuffle moves parsed fields rather than 500-character
    lines.  A level filter is applied before the shuffle.
    """
    rows = geography_lines(d, years, keep=())
    if levels is not None:
        rows = rows.where(F.col("summary_level").isin(list(levels)))
    # Partition on the area key: the de-duplication and the later joins with
    # count lines on the same key then share one shuffle.
    rows = rows.repartition(*SHUFFLE_KEY)
    return rows.dropDuplicates([*GEO_COLUMNS, "line_hash"]).drop("line_hash")


# ---------------------------------------------------------------- counts

def kept_count_text(d: Deliveries, year: int, segment: int) -> DataFrame:
    """Count lines of one year and segment that have the layout's shape."""
    return count_text(d, year, segment).where(
        F.col("text").rlike(count_line_pattern(year, segment)))


def count_text_of_areas(d: Deliveries, years, segment: int, keys: DataFrame) -> DataFrame:
    """Count lines (year, text) of a few areas, given by year, state and logrecno.

    Only the leading fields are read to find them, and the lines found are kept
    aside, so that shape checks and parsing see no others.
    """
    found = None
    for year in years:
        fields = F.split("text", re.escape(L.segment_separator(year)), len(L.SEGMENT_ID_FIELDS) + 1)
        part = count_text(d, year, segment).select(
            "year", F.trim(F.get(fields, 1)).alias("state"), F.trim(F.get(fields, 4)).alias("logrecno"), "text")
        found = part if found is None else found.unionByName(part)
    return materialize(found.join(keys, ["year", "state", "logrecno"], "left_semi").select("year", "text"))


def parse_counts(lines: DataFrame, year: int, segment: int, cells: dict[str, str],
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept count lines as (year, segment, state, logrecno, <cells>).

    ``cells`` maps output column -> cell name (e.g. ``{"total": "P0010001"}``).
    """
    sep = re.escape(L.segment_separator(year))
    fields = F.col("_fields")
    # Split no further than the last cell that is read; the rest of the line stays one piece.
    last = max([4, *(L.segment_position(segment, cell) for cell in cells.values())])
    return (lines.withColumn("_fields", F.split("text", sep, last + 2))
            .select(F.lit(year).alias("year"), F.lit(segment).alias("segment"),
                    F.trim(delimited_field(fields, 1)).alias("state"),
                    F.trim(delimited_field(fields, 4)).alias("logrecno"),
                    *[delimited_field(fields, L.segment_position(segment, cell))
                      .try_cast("bigint").alias(name) for name, cell in cells.items()],
                    F.xxhash64("text").alias("line_hash"), *keep))


def counts(d: Deliveries, year: int, segment: int, cells: dict[str, str],
           keys: DataFrame | None = None) -> DataFrame:
    """Kept count cells of one year and segment, identical lines counted once.

    Partitioned on the area key, like :func:`geography`, so the join of the
    two needs no further shuffle.  ``keys`` (year, state, logrecno), when
    given, restrict the lines first.
    """
    parsed = parse_counts(kept_count_text(d, year, segment), year, segment, cells)
    if keys is not None:
        parsed = parsed.join(keys, ["year", "state", "logrecno"], "left_semi")
    parsed = parsed.repartition(*SHUFFLE_KEY)
    key = ["year", "segment", "state", "logrecno", *cells, "line_hash"]
    return parsed.dropDuplicates(key).drop("line_hash")


def attach_counts(geo: DataFrame, d: Deliveries, cells: dict[str, str],
                  years=L.CENSUS_YEARS, restrict: bool = False) -> DataFrame:
    """Left-join count cells to geography rows on (year, state, logrecno).

    Each needed segment is joined separately, so an area missing from one
    segment keeps the cells of the others.  Cells of a segment that a year
    does not deliver are null.  With ``restrict`` (for geography filtered to
    a few summary levels), count lines are first cut to the geography's keys
    by a semi join, so the other count lines are never de-duplicated.
    """
    by_segment: dict[int, dict[str, str]] = {}
    for name, cell in cells.items():
        by_segment.setdefault(L.segment_of(cell), {})[name] = cell
    parts = []
    for year in years:
        g = geo.where(F.col("year") == year)
        keys = g.select("year", "state", "logrecno").distinct() if restrict else None
        for segment, wanted in sorted(by_segment.items()):
            if segment in L.SEGMENTS_BY_YEAR[year]:
                c = counts(d, year, segment, wanted, keys).drop("segment")
                g = g.join(c, ["year", "state", "logrecno"], "left")
            else:
                g = g.select("*", *[F.lit(None).cast("bigint").alias(n) for n in wanted])
        parts.append(g)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL

# Geography fields readable from the raw bytes in DuckDB: all lie before the
# name, so they are plain ASCII even when cast from bytes with escapes.
_SQL_GEO_TEXT = ("state", "summary_level", "logrecno", "region", "division", "state_code",
                 "county")


def geo_lines_sql(year: int) -> str:
    """DuckDB SELECT of the kept, de-duplicated geography lines of 2010 or 2020.

    Columns: year, state, summary_level (int), logrecno, region, division
    (int), state_code, county (empty codes as NULL).  Bytes are cast to text
    with non-ASCII bytes escaped, which leaves these leading fields in place;
    the 500-character rule is checked on the byte length.
    """
    if year == L.DELIMITED_YEAR:
        pick = {name: f"g[{L.GEO_FIELDS[name][1] + 1}]" for name in _SQL_GEO_TEXT}
        source = """(SELECT t, string_split(t, '|') AS g FROM cut) WHERE len(g) = 97"""
    else:
        pick = {name: f"substr(t, {L.GEO_FIELDS[name][0][0]}, {L.GEO_FIELDS[name][0][1]})"
                for name in _SQL_GEO_TEXT}
        source = "cut WHERE chars = 500"
    ints = ("summary_level", "region", "division")
    cols = ", ".join(
        f"TRY_CAST(trim({expr}) AS INTEGER) AS {name}" if name in ints
        else f"nullif(trim({expr}), '') AS {name}" for name, expr in pick.items())
    return f"""(
  WITH raw AS (
    SELECT line::VARCHAR AS v, octet_length(line) AS n FROM geo_lines WHERE census_year = {year}),
  cut AS (
    SELECT CASE WHEN v LIKE '%\\x0D' THEN left(v, length(v) - 4) ELSE v END AS t,
           n - CASE WHEN v LIKE '%\\x0D' THEN 1 ELSE 0 END AS chars
    FROM raw)
  SELECT DISTINCT {year} AS year, {cols}, t FROM {source})"""


def count_lines_sql(year: int, segment: int, cells: dict[str, str]) -> str:
    """DuckDB SELECT of kept, de-duplicated count lines: year, state, logrecno, <cells>."""
    sep = L.segment_separator(year)
    n = L.segment_field_count(segment)
    picks = ", ".join(f"TRY_CAST(f[{L.segment_position(segment, cell) + 1}] AS BIGINT) AS {name}"
                      for name, cell in cells.items())
    return f"""(
  SELECT {year} AS year, trim(f[2]) AS state, trim(f[5]) AS logrecno{', ' + picks if picks else ''}
  FROM (SELECT string_split(t, '{sep}') AS f
        FROM (SELECT DISTINCT regexp_replace(line, '\\r$', '') AS t FROM count_lines
              WHERE census_year = {year} AND segment = {segment}))
  WHERE len(f) = {n}
    AND list_bool_and(list_transform(f[6:], lambda x: regexp_full_match(x, '[0-9]+'))))"""
