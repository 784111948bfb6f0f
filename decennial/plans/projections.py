"""Projected populations that add up from tracts over counties to states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.growth import projection
from decennial.session import materialize


def share_out(children: DataFrame, parents: DataFrame, key: Sequence[str]) -> DataFrame:
    """``children`` with ``projection_2030``: whole people of the parent with the same ``key``.

    A child's weight is its own projection, else its population, else 0; if all are 0, the
    shares are equal.  Shares are rounded down, and the people left over go one each to
    the largest remainders, ties to the smallest area code.  The sums are decimal, so
    no share is off by a rounding error.  Without a parent the result is null.
    """
    # A state has at most some hundred counties, a county some thousand tracts.
    family = Window.partitionBy(*key)
    exact = lambda number: number.cast("decimal(19,0)")
    weight = F.coalesce("own_projection", "population_2020", F.lit(0))
    weighed = children.join(parents.select(*key, F.col("projection_2030").alias("_whole")), list(key), "left").withColumn(
        "_weight", F.when(F.sum(weight).over(family) > 0, weight).otherwise(1))
    parts = weighed.withColumn("_part", exact(F.col("_whole")) * exact(F.col("_weight"))).withColumn(
        "_all", exact(F.sum("_weight").over(family)))
    cut = parts.withColumn("_share", F.expr("_part div _all")).withColumn("_rest", F.expr("_part % _all"))
    place = F.row_number().over(family.orderBy(F.desc("_rest"), "area_code"))
    one_more = place <= F.col("_whole") - F.sum("_share").over(family)
    return cut.select(*children.columns, (F.col("_share") + one_more.cast("bigint")).alias("projection_2030"))


def consistent_projection(area_panel: DataFrame, periods: Sequence[int] = L.CENSUS_YEARS) -> DataFrame:
    """Projection of every state, county and tract of the last census, equal to the sum of its parts.

    ``area_panel`` has the codes ``state_code`` and ``county`` besides its usual columns.
    States keep their own projection; it is shared out among their counties, and a
    county's share among its tracts.  ``own_projection`` is what an area's own three
    censuses give, null if one is missing.
    """
    last = periods[-1]
    of_year = lambda name, year: F.max(F.when(F.col("year") == year, F.col(name)))
    levels = L.STATE_LEVEL, L.COUNTY_LEVEL, L.TRACT_LEVEL
    per_area = area_panel.where(F.col("summary_level").isin(*levels)).groupBy("area_code", "summary_level").agg(
        F.max(F.col("year") == last).alias("_counted"),
        *[of_year(name, last).alias(name) for name in ("state", "state_code", "county")],
        *[of_year("total_population", year).alias(f"_p{i}") for i, year in enumerate(periods)])
    areas = materialize(per_area.where("_counted").select(
        "area_code", "state", F.col("summary_level").cast("int").alias("summary_level"), "state_code", "county",
        F.col("_p2").cast("bigint").alias("population_2020"),
        projection(F.col("_p0"), F.col("_p1"), F.col("_p2")).alias("own_projection")))
    at = lambda level: areas.where(F.col("summary_level") == level)
    states = at(L.STATE_LEVEL).withColumn("projection_2030", F.col("own_projection"))
    counties = share_out(at(L.COUNTY_LEVEL), states, ["state_code"])
    tracts = share_out(at(L.TRACT_LEVEL), counties, ["state_code", "county"])
    return states.unionByName(counties).unionByName(tracts).drop("state_code", "county")
