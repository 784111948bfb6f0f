"""Analyses over an entity-by-period panel.

Every function takes the panel DataFrame and the names of its columns, so
the same code runs on the census state panel (state, region, year,
total_population) or any other table of entities measured per period.
The panel has one row per (entity, period); it is small (entities x
periods), but nothing here collects it: rankings are windows, alignments
are conditional aggregations, and the only broadcast is a chosen cohort
whose size is bounded by ``k`` times the number of periods.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.growth import growth_rate, pct_growth, projection, safe_share
from decennial.operators.ranking import align_periods, present_in_all, rank_within

YEARS = L.CENSUS_YEARS


def top_state_history(panel: DataFrame, k: int = 5, entity: str = "state",
                      measure: str = "total_population", period: str = "year") -> DataFrame:
    """Every period's row of each entity ranked in the top ``k`` of any period.

    Ranks are by measure descending, ties by entity ascending; rows with a
    null measure are ignored.  Sorted by period, measure, entity.
    """
    rows = panel.where(F.col(measure).isNotNull()).select(entity, measure, period)
    ranked = rank_within(rows, [period], [F.col(measure).desc(), F.col(entity).asc()], "_rank")
    # At most k entities per period: a bounded set, safe to broadcast.
    chosen = ranked.where(F.col("_rank") <= k).select(entity).distinct()
    history = rows.join(F.broadcast(chosen), entity, "left_semi").dropDuplicates([entity, period])
    return history.orderBy(period, measure, entity)


def region_totals_by_year(panel: DataFrame, group: str = "region", measure: str = "total_population",
                          period: str = "year") -> DataFrame:
    """Sum of the measure per (group, period); a null group is its own group."""
    totals = panel.groupBy(group, period).agg(F.sum(measure).alias(measure))
    return totals.select(group, period, measure).orderBy(period, measure, group)


def state_projection_2030(panel: DataFrame, entity: str = "state", measure: str = "total_population",
                          period: str = "year", periods: Sequence[int] = YEARS) -> DataFrame:
    """Three observed rows and one projected row per entity, with a growth rate.

    Entities need a non-null measure in all three periods.  The projected
    period is the last one plus the spacing of the periods.
    """
    p0, p1, p2 = periods
    next_period = p2 + (p2 - p1)
    rows = panel.where(F.col(measure).isNotNull())
    wide = align_periods(rows, [entity], period, measure, periods, agg="max")
    wide = wide.where(present_in_all(periods))
    a, b, c = (F.col(f"p{p}") for p in periods)
    wide = wide.select(entity, a.alias("p0"), b.alias("p1"), c.alias("p2"),
                       growth_rate(a, b, c).alias("growth_rate"),
                       projection(a, b, c).alias("p3"))
    points = F.array(*[F.struct(F.lit(y).alias(period), F.col(f"p{i}").alias("population"))
                       for i, y in enumerate((p0, p1, p2, next_period))])
    return wide.select(entity, "growth_rate", F.inline(points)).select(
        entity, F.col("population").cast("bigint").alias("population"), "growth_rate",
        F.col(period).cast("int").alias(period))


def fastest_growing_regions(panel: DataFrame, agg: str = "max", n: int = 10,
                            group: str = "region", measure: str = "total_population",
                            period: str = "year", periods: Sequence[int] = YEARS) -> DataFrame:
    """Groups ranked by growth over the whole span, with decade differences.

    ``agg="max"`` measures a group by its largest member (the original
    analysis); ``agg="sum"`` by its total.  Groups must occur (non-null) in
    all periods.  Keeps the ``n`` highest percentages, nulls last, ties by
    group ascending.  Aggregating before aligning avoids the many-to-many
    join of per-period member rows.
    """
    p0, p1, p2 = periods
    rows = panel.where(F.col(group).isNotNull())
    wide = align_periods(rows, [group], period, measure, periods, agg=agg, prefix="population_")
    wide = wide.where(present_in_all(periods))
    pop = {p: F.col(f"population_{p}") for p in periods}
    pairs = [(p0, p1), (p1, p2), (p0, p2)]
    out = wide.select(
        group, *[pop[p].cast("bigint").alias(f"population_{p}") for p in periods],
        *[(pop[b] - pop[a]).cast("bigint").alias(f"growth_{a}_to_{b}") for a, b in pairs],
        *[pct_growth(pop[a], pop[b], 1).alias(f"pct_growth_{a}_to_{b}") for a, b in pairs])
    return out.orderBy(F.col(f"pct_growth_{p0}_to_{p2}").desc_nulls_last(),
                       F.col(group).asc()).limit(n)


def state_rank_changes(panel: DataFrame, entity: str = "state", measure: str = "total_population",
                       period: str = "year", spacing: int = 10) -> DataFrame:
    """Rank per period and places moved since the previous period (up is positive)."""
    rows = panel.where(F.col(measure).isNotNull()).select(entity, period, measure)
    ranked = rank_within(rows, [period], [F.col(measure).desc(), F.col(entity).asc()])
    w = Window.partitionBy(entity).orderBy(period)
    prev_rank = F.lag("rank").over(w)
    prev_period = F.lag(period).over(w)
    change = F.when(prev_period == F.col(period) - spacing, prev_rank - F.col("rank"))
    return ranked.select(entity, F.col(period).cast("int").alias(period), measure,
                         F.col("rank").cast("int").alias("rank"),
                         change.cast("int").alias("rank_change"))


def region_share_by_year(panel: DataFrame, group: str = "region", measure: str = "total_population",
                         period: str = "year") -> DataFrame:
    """Each group's share of the all-group total per period."""
    totals = panel.groupBy(group, period).agg(F.sum(measure).alias(measure))
    national = panel.groupBy(period).agg(F.sum(measure).alias("national_population"))
    joined = totals.join(national, period, "left")
    return joined.select(group, period, measure, "national_population",
                         safe_share(F.col(measure), F.col("national_population")).alias("share"))


def division_totals_by_year(panel: DataFrame, measure: str = "total_population") -> DataFrame:
    """Totals and member counts per (region, division, year)."""
    return panel.groupBy("region", "division", "year").agg(
        F.sum(measure).alias(measure), F.count(F.lit(1)).alias("states"))


def race_composition_by_state(panel: DataFrame) -> DataFrame:
    """Share of each race group and of Hispanic origin in every panel row."""
    shares = [safe_share(F.col(c), F.col("total_population")).alias(f"{c}_share")
              for c in (*L.RACE_COLUMNS, "hispanic")]
    return panel.select("state", "year", "total_population", *shares)


def hispanic_share_change_by_state(panel: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """Hispanic share per census year and its change over the whole span, in points."""
    p0, _, p2 = periods
    rows = panel.select("state", "year",
                        safe_share(F.col("hispanic"), F.col("total_population")).alias("share"))
    wide = rows.groupBy("state").agg(
        *[F.max(F.when(F.col("year") == p, F.col("share"))).alias(f"share_{p}") for p in periods])
    change = (F.col(f"share_{p2}") - F.col(f"share_{p0}")) * F.lit(100.0)
    return wide.select("state", *[f"share_{p}" for p in periods],
                       change.alias(f"change_{p0}_to_{p2}"))


# The region-growth analysis as Spark SQL over a registered panel view
# (``{view}``), for SQL users; it aggregates each year before aligning the
# years, like :func:`fastest_growing_regions`.
FASTEST_GROWING_REGIONS_SPARK_SQL = """
WITH per_year AS (
  SELECT region, year, {agg}(total_population) AS pop
  FROM {view} WHERE region IS NOT NULL GROUP BY region, year),
aligned AS (
  SELECT a.region, a.pop AS population_2000, b.pop AS population_2010, c.pop AS population_2020
  FROM per_year a
  JOIN per_year b ON a.region = b.region AND b.year = 2010
  JOIN per_year c ON a.region = c.region AND c.year = 2020
  WHERE a.year = 2000)
SELECT region, population_2000, population_2010, population_2020,
       population_2010 - population_2000 AS growth_2000_to_2010,
       population_2020 - population_2010 AS growth_2010_to_2020,
       population_2020 - population_2000 AS growth_2000_to_2020,
       round(try_divide(CAST(population_2010 - population_2000 AS DOUBLE), population_2000) * 100, 1)
         AS pct_growth_2000_to_2010,
       round(try_divide(CAST(population_2020 - population_2010 AS DOUBLE), population_2010) * 100, 1)
         AS pct_growth_2010_to_2020,
       round(try_divide(CAST(population_2020 - population_2000 AS DOUBLE), population_2000) * 100, 1)
         AS pct_growth_2000_to_2020
FROM aligned
ORDER BY pct_growth_2000_to_2020 DESC NULLS LAST, region
LIMIT {n}
"""


def fastest_growing_regions_sql(panel: DataFrame, agg: str = "max", n: int = 10) -> DataFrame:
    """:func:`fastest_growing_regions` written in Spark SQL over a temporary view."""
    if agg not in ("max", "sum"):
        raise ValueError("agg must be 'max' or 'sum'")
    view = f"census_panel_{uuid.uuid4().hex[:12]}"
    panel.createOrReplaceTempView(view)
    return panel.sparkSession.sql(FASTEST_GROWING_REGIONS_SPARK_SQL.format(view=view, agg=agg, n=int(n)))
