"""Detailed area extracts (55 columns) and the housing / group-quarters views.

An extract row is one kept geography line with the population-by-Hispanic-
origin cells of segment 1, the adult cells and housing units of segment 2,
and the group-quarters cells of segment 3 (2020 only).  Each segment is
left-joined on (year, state, logrecno); all sides are partitioned on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.growth import safe_share
from decennial.session import materialize
from decennial.sources import lines
from decennial.sources.tables import Deliveries

EXTRACT_LEVELS = (L.STATE_LEVEL, L.COUNTY_LEVEL, L.COUSUB_LEVEL)


def detailed_extract(d: Deliveries, year: int,
                     levels: Sequence[int] | None = EXTRACT_LEVELS) -> DataFrame:
    """The detailed extract of one census year; ``levels=None`` keeps all levels.

    With a level filter the geography keys are few, so count lines are cut
    to them before de-duplication.
    """
    geo = lines.geography(d, (year,), None if levels is None else tuple(levels))
    if levels is not None:
        geo = materialize(geo)
    geo = geo.withColumnRenamed("hu100", "housing_units")
    joined = lines.attach_counts(geo, d, L.extract_count_cells(), (year,),
                                 restrict=levels is not None)
    return joined.select(*[F.col(c) for c in L.extract_columns()])


def _state_counts(d: Deliveries, cells: dict[str, str]) -> DataFrame:
    """The given count cells of every jurisdiction in 2010 and 2020."""
    years = (2010, 2020)
    geo = materialize(lines.geography(d, years, (L.STATE_LEVEL,)))
    return lines.attach_counts(geo, d, cells, years, restrict=True)


def adult_share_by_state(d: Deliveries) -> DataFrame:
    """Share of each jurisdiction's population aged 18 and over."""
    rows = _state_counts(d, {"total_population": "P0020001", "adult_population": "P0040001"})
    return rows.select("state", "year", "total_population", "adult_population",
                       safe_share(F.col("adult_population"), F.col("total_population")).alias("adult_share"))


def housing_by_state(d: Deliveries) -> DataFrame:
    """Housing units, occupied and vacant, per jurisdiction."""
    rows = _state_counts(d, {"housing_total": "H0010001", "housing_occupied": "H0010002",
                             "housing_vacant": "H0010003"})
    return rows.select("state", "year", "housing_total", "housing_occupied", "housing_vacant",
                       safe_share(F.col("housing_vacant"), F.col("housing_total"))
                       .alias("vacancy_rate"))


def housing_vacancy_by_county(d: Deliveries, years: Sequence[int] = (2010, 2020)) -> DataFrame:
    """Vacant share of housing units per county, summed from block records."""
    geo = lines.geography(d, tuple(years), (L.BLOCK_LEVEL,))
    cells = {"housing_units": "H0010001", "vacant_units": "H0010003"}
    joined = lines.attach_counts(geo, d, cells, tuple(years))
    county = F.concat(F.coalesce("state_code", F.lit("")), F.coalesce("county", F.lit("")))
    agg = joined.groupBy("year", county.alias("county_code")).agg(
        F.max("state").alias("state"), F.sum("housing_units").alias("housing_units"),
        F.sum("vacant_units").alias("vacant_units"))
    return agg.select("year", "county_code", "state", "housing_units", "vacant_units",
                      safe_share(F.col("vacant_units"), F.col("housing_units"))
                      .alias("vacancy_rate"))


GROUP_QUARTERS_SUMS = {"gq_total": "P0050001", "gq_institutional": "P0050002",
                       "gq_noninstitutional": "P0050007", "gq_college": "P0050008",
                       "gq_military": "P0050009"}


def group_quarters_by_state(d: Deliveries, year: int = 2020) -> DataFrame:
    """Group-quarters population by type per jurisdiction, summed from blocks."""
    geo = lines.geography(d, (year,), (L.BLOCK_LEVEL,))
    joined = lines.attach_counts(geo, d, GROUP_QUARTERS_SUMS, (year,))
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("blocks"),
        *[F.sum(c).alias(c) for c in GROUP_QUARTERS_SUMS])


def _extract_state_sql(year: int) -> str:
    geo = lines.geo_lines_sql(year)
    seg1 = lines.count_lines_sql(year, 1, {"total_population": "P0020001"})
    seg2 = lines.count_lines_sql(year, 2, {"adult_total_population": "P0040001",
                                           "housing_total": "H0010001",
                                           "housing_occupied": "H0010002",
                                           "housing_vacant": "H0010003"})
    return f"""
  SELECT g.state, g.year, s1.total_population, s2.adult_total_population,
         s2.housing_total, s2.housing_occupied, s2.housing_vacant
  FROM {geo} g
  LEFT JOIN {seg1} s1 ON g.state = s1.state AND g.logrecno = s1.logrecno
  LEFT JOIN {seg2} s2 ON g.state = s2.state AND g.logrecno = s2.logrecno
  WHERE g.summary_level = 40"""


_EXTRACT_STATE_ROWS_SQL = " UNION ALL ".join(_extract_state_sql(y) for y in (2010, 2020))

# Reference SQL (DuckDB dialect) of the adult share per jurisdiction.
ADULT_SHARE_BY_STATE_SQL = f"""
SELECT state, CAST(year AS INTEGER) AS year, total_population,
       adult_total_population AS adult_population,
       CASE WHEN total_population = 0 THEN NULL
            ELSE adult_total_population / total_population END AS adult_share
FROM ({_EXTRACT_STATE_ROWS_SQL})
"""

# Reference SQL (DuckDB dialect) of housing units per jurisdiction.
HOUSING_BY_STATE_SQL = f"""
SELECT state, CAST(year AS INTEGER) AS year, housing_total, housing_occupied, housing_vacant,
       CASE WHEN housing_total = 0 THEN NULL ELSE housing_vacant / housing_total END
         AS vacancy_rate
FROM ({_EXTRACT_STATE_ROWS_SQL})
"""


def _block_housing_sql(year: int) -> str:
    geo = lines.geo_lines_sql(year)
    seg2 = lines.count_lines_sql(year, 2, {"h1": "H0010001", "h3": "H0010003"})
    return f"""
  SELECT g.year, coalesce(g.state_code, '') || coalesce(g.county, '') AS county_code,
         g.state, s.h1, s.h3
  FROM {geo} g LEFT JOIN {seg2} s ON g.state = s.state AND g.logrecno = s.logrecno
  WHERE g.summary_level = 750"""


# Reference SQL (DuckDB dialect) of the vacant share of housing per county.
HOUSING_VACANCY_BY_COUNTY_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, county_code, max(state) AS state,
       CAST(sum(h1) AS BIGINT) AS housing_units, CAST(sum(h3) AS BIGINT) AS vacant_units,
       CASE WHEN sum(h1) = 0 THEN NULL ELSE CAST(sum(h3) AS DOUBLE) / sum(h1) END AS vacancy_rate
FROM ({" UNION ALL ".join(_block_housing_sql(y) for y in (2010, 2020))})
GROUP BY year, county_code
"""

# Reference SQL (DuckDB dialect) of group quarters per jurisdiction in 2020.
GROUP_QUARTERS_BY_STATE_2020_SQL = f"""
SELECT g.state, count(*) AS blocks,
       {", ".join(f"CAST(sum(s.{c}) AS BIGINT) AS {c}" for c in GROUP_QUARTERS_SUMS)}
FROM {lines.geo_lines_sql(2020)} g
LEFT JOIN {lines.count_lines_sql(2020, 3, GROUP_QUARTERS_SUMS)} s
  ON g.state = s.state AND g.logrecno = s.logrecno
WHERE g.summary_level = 750
GROUP BY g.state
"""
