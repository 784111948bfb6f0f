"""Generic views of count segments: tolerant parsing and a long cell table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.fields import cut_one_cr
from decennial.sources import lines
from decennial.sources.tables import Deliveries


def _layout_size(year_col, segment_col) -> F.Column:
    size = F.lit(None).cast("int")
    for segment in (1, 2, 3):
        size = F.when(segment_col == segment, F.lit(L.segment_field_count(segment))).otherwise(size)
    return size


def segment_lines_tolerant_parse(d: Deliveries) -> DataFrame:
    """Every non-blank count line, at most as wide as its layout, as a count array.

    Short lines are padded with nulls; cells that are not all digits are null.
    Repeated lines and file copies are kept.
    """
    text = cut_one_cr("line")
    sep = F.when(F.col("census_year") == L.DELIMITED_YEAR, F.lit(r"\|")).otherwise(F.lit(","))
    rows = d.count_lines.select("record_id", "census_year", "segment", text.alias("text"))
    rows = rows.where(F.length("text") > 0).withColumn("_f", F.split("text", sep, -1)) \
        .withColumn("_n", _layout_size(F.col("census_year"), F.col("segment")))
    rows = rows.where(F.size("_f") <= F.col("_n"))
    first = len(L.SEGMENT_ID_FIELDS)
    positions = F.sequence(F.lit(first), F.col("_n") - 1)
    checked = F.transform(
        positions, lambda i: F.when(F.get(F.col("_f"), i).rlike(r"^[0-9]+\z"),
                                    F.get(F.col("_f"), i).try_cast("bigint")))
    # One whole-line test finds lines whose count fields are all digits;
    # those skip the per-cell checks.
    plain = F.transform(positions, lambda i: F.get(F.col("_f"), i).try_cast("bigint"))
    all_digits = F.col("text").rlike(r"^(?:[^,|]*[,|]){5}[0-9]+(?:[,|][0-9]+)*\z")
    cells = F.when(all_digits, plain).otherwise(checked)
    return rows.select("record_id", "census_year", "segment",
                       F.get(F.col("_f"), 1).alias("stusab"),
                       F.get(F.col("_f"), 4).alias("logrecno"),
                       cells.alias("counts"))


def layout_names(layout_fields: DataFrame, year: int, segment: int) -> list[str]:
    """Field names of one segment layout by position (a fixed-size table, read once)."""
    rows = (layout_fields.where((F.col("census_year") == year)
                                & (F.col("record_type") == f"segment{segment}"))
            .select("position", "field_name").collect())
    by_position = {r.position: r.field_name for r in rows}
    return [by_position.get(i) for i in range(1, L.segment_field_count(segment) + 1)]


def segment_counts_long(d: Deliveries, layout_fields: DataFrame,
                        years=(2010, 2020)) -> DataFrame:
    """One row per count cell of every kept, de-duplicated count line.

    Field names come from the layout table; each cell takes its name from a
    literal array indexed by position, so the exploded cells need no join.
    """
    parts = []
    first = len(L.SEGMENT_ID_FIELDS)
    for year in years:
        sep = re.escape(L.segment_separator(year))
        for segment in L.SEGMENTS_BY_YEAR[year]:
            n = L.segment_field_count(segment)
            names = F.array(*[F.lit(v).cast("string") for v in layout_names(layout_fields, year, segment)])
            kept = lines.kept_count_text(d, year, segment).select("year", "segment", "text")
            kept = kept.dropDuplicates(["year", "segment", "text"])
            # The fields are a column of their own, so each line is split once,
            # not once per column or cell.  Every kept line has cells; the outer
            # explode spares a test for empty arrays, which would split each
            # line again before the shuffle.
            fields = F.col("_fields")
            split = kept.withColumn("_fields", F.split("text", sep, -1)).select(
                "year", "segment", F.trim(F.get(fields, 1)).alias("state"),
                F.trim(F.get(fields, 4)).alias("logrecno"),
                F.slice(fields, first + 1, n - first).alias("_cells"))
            cells = split.select("year", "segment", "state", "logrecno",
                                 F.posexplode_outer("_cells").alias("_i", "_v"))
            parts.append(cells.select(
                F.col("year").alias("census_year"), "state", "logrecno", "segment",
                F.get(names, F.col("_i") + first).alias("field_name"),
                F.col("_v").try_cast("bigint").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) of the tolerant count-line parse.
TOLERANT_PARSE_SQL = r"""
WITH cut AS (
  SELECT record_id, census_year, segment, regexp_replace(line, '\r$', '') AS t,
         CASE segment WHEN 1 THEN 149 WHEN 2 THEN 152 ELSE 15 END AS n,
         CASE WHEN census_year = 2020 THEN '|' ELSE ',' END AS sep
  FROM count_lines),
split AS (
  SELECT record_id, census_year, segment, n, string_split(t, sep) AS f
  FROM cut WHERE length(t) > 0)
SELECT record_id, census_year, segment, f[2] AS stusab, f[5] AS logrecno,
       list_transform(range(6, n + 1), lambda i: CASE WHEN regexp_full_match(f[i], '[0-9]+')
                                                     THEN TRY_CAST(f[i] AS BIGINT) END) AS counts
FROM split WHERE len(f) <= n
"""


# Reference SQL (DuckDB dialect) of the long cell table of 2010 and 2020.
SEGMENT_COUNTS_LONG_SQL = r"""
WITH kept AS (
  SELECT DISTINCT census_year, segment, regexp_replace(line, '\r$', '') AS t
  FROM count_lines WHERE census_year IN (2010, 2020)),
split AS (
  SELECT census_year, segment,
         string_split(t, CASE WHEN census_year = 2020 THEN '|' ELSE ',' END) AS f,
         CASE segment WHEN 1 THEN 149 WHEN 2 THEN 152 ELSE 15 END AS n
  FROM kept),
good AS (
  SELECT * FROM split
  WHERE len(f) = n AND list_bool_and(list_transform(f[6:], lambda x: regexp_full_match(x, '[0-9]+')))),
cells AS (
  SELECT census_year, segment, trim(f[2]) AS state, trim(f[5]) AS logrecno,
         unnest(range(6, n + 1)) AS position, f
  FROM good)
SELECT c.census_year, c.state, c.logrecno, c.segment, l.field_name,
       TRY_CAST(c.f[c.position] AS BIGINT) AS value
FROM cells c
LEFT JOIN layout_fields l
  ON l.census_year = c.census_year AND l.record_type = 'segment' || c.segment
     AND l.position = c.position
"""
