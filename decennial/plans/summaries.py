"""Per-state population summaries and the three-census panel.

A state summary row comes from a jurisdiction's level-040 geography line
(state, level, region) and the segment-1 count line with the same
(state, record number): total population, the seven race groups and the
Hispanic / not-Hispanic pair.  The panel stacks the three census years and is
the input of every analysis.

Only level-040 areas are needed, so the count lines are first restricted to
the (tiny, size-checked, broadcast) set of level-040 keys before they are
de-duplicated and joined; the large count table is scanned once and never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.session import materialize
from decennial.sources import lines
from decennial.sources.tables import Deliveries

KEY = ["year", "state", "logrecno"]


def state_rows(d: Deliveries, years=L.CENSUS_YEARS) -> DataFrame:
    """Summary rows of the given census years, with ``division`` and ``logrecno``.

    One semi join serves all years: the level-040 keys of every year restrict
    the count lines before they are checked, parsed and de-duplicated.
    """
    years = tuple(years)
    # Level-040 lines are one per jurisdiction and year: computed once, then
    # used for the keys and the join.
    geo = materialize(lines.geography(d, years, levels=(L.STATE_LEVEL,)))
    text = lines.count_text_of_areas(d, years, 1, geo.select(*KEY).distinct())
    raw = None
    for year in years:
        kept = text.where((F.col("year") == year) & F.col("text").rlike(lines.count_line_pattern(year, 1)))
        part = lines.parse_counts(kept, year, 1, L.SUMMARY_COUNTS)
        raw = part if raw is None else raw.unionByName(part)
    cells = list(L.SUMMARY_COUNTS)
    seg1 = raw.dropDuplicates([*KEY, *cells, "line_hash"]).drop("line_hash", "segment")
    joined = geo.join(seg1, KEY, "left")
    return joined.select(
        "state", F.col("summary_level").cast("int").alias("summary_level"), "region",
        *cells, F.col("year").cast("int").alias("year"), "division", "logrecno")


def state_summary(d: Deliveries, year: int) -> DataFrame:
    """The 14-column state summary of one census year."""
    return state_rows(d, (year,)).select(*L.SUMMARY_COLUMNS)


def state_summary_panel(d: Deliveries, with_division: bool = False) -> DataFrame:
    """All three census years' summaries stacked into one panel."""
    panel = state_rows(d, L.CENSUS_YEARS)
    cols = [*L.SUMMARY_COLUMNS, "division"] if with_division else list(L.SUMMARY_COLUMNS)
    return panel.select(*cols)


def _summary_sql(year: int) -> str:
    """DuckDB reference SQL of one year's state summary over the raw line tables.

    Geography bytes are cast to text with non-ASCII bytes escaped, which
    leaves the ASCII key fields (all before the name) in place; the
    500-character rule is checked on the byte length.
    """
    sep = L.segment_separator(year)
    cells = ", ".join(
        f"CAST(f[{L.segment_position(1, cell) + 1}] AS BIGINT) AS {name}"
        for name, cell in L.SUMMARY_COUNTS.items())
    if year == L.DELIMITED_YEAR:
        geo = """
  SELECT DISTINCT trim(g[2]) AS state, trim(g[3]) AS sumlev, trim(g[8]) AS logrecno,
         TRY_CAST(trim(g[11]) AS INTEGER) AS region, t
  FROM (SELECT t, string_split(t, '|') AS g FROM cut) WHERE len(g) = 97"""
    else:
        geo = """
  SELECT DISTINCT trim(substr(t, 7, 2)) AS state, trim(substr(t, 9, 3)) AS sumlev,
         trim(substr(t, 19, 7)) AS logrecno, TRY_CAST(trim(substr(t, 26, 1)) AS INTEGER) AS region, t
  FROM cut WHERE chars = 500"""
    return f"""
WITH raw AS (
  SELECT line::VARCHAR AS v, octet_length(line) AS n FROM geo_lines WHERE census_year = {year}),
cut AS (
  SELECT CASE WHEN v LIKE '%\\x0D' THEN left(v, length(v) - 4) ELSE v END AS t,
         n - CASE WHEN v LIKE '%\\x0D' THEN 1 ELSE 0 END AS chars
  FROM raw),
geo AS ({geo}),
seg AS (
  SELECT DISTINCT regexp_replace(line, '\\r$', '') AS t
  FROM count_lines WHERE census_year = {year} AND segment = 1),
kept AS (
  SELECT string_split(t, '{sep}') AS f FROM seg),
cnt AS (
  SELECT trim(f[2]) AS state, trim(f[5]) AS logrecno, {cells}
  FROM kept
  WHERE len(f) = 149
    AND list_bool_and(list_transform(f[6:], lambda x: regexp_full_match(x, '[0-9]+'))))
SELECT geo.state, 40 AS summary_level, geo.region,
       {", ".join(f"cnt.{name}" for name in L.SUMMARY_COUNTS)}, {year} AS year
FROM geo LEFT JOIN cnt ON geo.state = cnt.state AND geo.logrecno = cnt.logrecno
WHERE geo.sumlev = '040'
"""


# Reference SQL (DuckDB dialect) of the 2010 and 2020 state summaries.
STATE_SUMMARY_2010_SQL = _summary_sql(2010)
STATE_SUMMARY_2020_SQL = _summary_sql(2020)
