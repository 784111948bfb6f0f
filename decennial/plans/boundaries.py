"""Earlier populations on the tracts of a later census.

Every earlier block counts for the tract of the nearest later block of its state.
The nearest one is found on a grid over the globe in three dimensions, where
neither the poles nor the 180th meridian need care: a block looks at the two cells
closest to it on every axis.  The nearest block found within half a cell width is
the nearest of all, as those in other cells are farther away; the rest search again
in cells four times as wide.  The first cells are narrower than a city block, so
however dense an area is, a block is compared with a few others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial.session import materialize

FIRST_CELL = 1.25e-5        # in earth radii, about 80 m
WIDEN = 4


def _cells(width: float, shift: float = 0.0) -> list:
    """The cell on each axis of the point moved by ``shift`` cells."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sides = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(side / width + shift).alias(name) for side, name in zip(sides, "xyz", strict=True)]


def within_reach(points: DataFrame, targets: DataFrame, width: float) -> DataFrame:
    """Pairs of a point and a target of its state in the eight cells closest to the point.

    They hold all targets within half a cell ``width``.
    """
    near = points.select("state", "latitude", "longitude", *_cells(width, -0.5))
    for side in "xyz":
        near = near.select(*[c for c in near.columns if c != side],
                           F.explode(F.array(F.col(side), F.col(side) + 1)).alias(side))
    there = targets.select("state", "area_code", "tract_code", F.col("latitude").alias("to_latitude"),
                           F.col("longitude").alias("to_longitude"), *_cells(width))
    return near.join(there, ["state", *"xyz"])


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """The ``area_code`` and ``tract_code`` of the nearest target of the same state for every point.

    Both tables have state, latitude and longitude without nulls.  Ties go to the
    smallest area_code; points of a state without targets are left out.
    """
    point = ["state", "latitude", "longitude"]
    left = points.select(*point).distinct().join(targets.select("state").distinct(), "state", "left_semi")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sin2 = lambda angle: F.pow(F.sin(angle / 2), 2)
    # The haversine, which grows with the distance; the straight line is twice its root.
    apart = sin2(lat - F.radians("to_latitude")) + F.cos(lat) * F.cos(F.radians("to_latitude")) * sin2(
        lon - F.radians("to_longitude"))
    found, width = [], FIRST_CELL
    while True:
        left = materialize(left)
        if left.isEmpty():
            break
        last = width > 4        # twice as wide as the globe: all targets are compared
        best = materialize(within_reach(left, targets, width).withColumn("apart", apart)
                           .where((4 * F.col("apart") <= (width / 2 * (1 - 1e-9)) ** 2) | F.lit(last))
                           .groupBy(*point).agg(F.min(F.struct("apart", "area_code", "tract_code")).alias("best")))
        found.append(best.select(*point, "best.area_code", "best.tract_code"))
        left = left.join(best, point, "left_anti")
        if last:
            break
        width *= WIDEN
    nearest_ones = found[0] if found else points.select(*point, F.lit("").alias("area_code"), F.lit("").alias("tract_code")).limit(0)
    for part in found[1:]:
        nearest_ones = nearest_ones.unionByName(part)
    return nearest_ones


def tract_history(blocks: DataFrame) -> DataFrame:
    """Population of every 2020 tract in the three census years, on its 2020 ground.

    ``blocks`` has year, state, area_code, tract_code, total_population, latitude
    and longitude.  Earlier blocks without coordinates are left out.
    """
    blocks = materialize(blocks)
    latest = blocks.where("year = 2020")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    earlier = (blocks.where((F.col("year") < 2020) & located & F.col("total_population").isNotNull())
               .groupBy("state", "latitude", "longitude").agg(*[
                   F.sum(F.when(F.col("year") == y, F.col("total_population"))).alias(f"population_{y}") for y in (2000, 2010)]))
    moved = earlier.join(nearest(earlier, latest.where(located)), ["state", "latitude", "longitude"])
    own = latest.select("tract_code", "state", F.col("total_population").alias("population_2020"))
    total = lambda y: F.coalesce(F.sum(f"population_{y}"), F.lit(0)).alias(f"population_{y}")
    return (own.unionByName(moved.select("tract_code", "state", "population_2000", "population_2010"), allowMissingColumns=True)
            .groupBy("tract_code").agg(F.max("state").alias("state"), total(2000), total(2010), total(2020))
            .withColumn("growth_2000_to_2020", F.col("population_2020") - F.col("population_2000")))
