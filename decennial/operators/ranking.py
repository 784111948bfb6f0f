"""Ranking and period-alignment operators for entity-by-period tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Gap-free position (1, 2, 3, ...) within each partition by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, with their position.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group that holds most rows sends at most ``k`` rows per map
    task across the network.
    """
    return rank_within(df, partition, order, name).where(F.col(name) <= k)


def align_periods(df: DataFrame, entity: Sequence[str], period: str, measure: str,
                  periods: Sequence[int], agg: str = "max", prefix: str = "p",
                  extra: Sequence[Column] = ()) -> DataFrame:
    """One row per entity with one column per period (``<prefix><period>``).

    A single grouped aggregation with conditional aggregates, so it needs one
    shuffle on the entity and keeps the map-side partial aggregation.  Also
    adds ``present_<period>`` flags telling whether the entity has any row in
    that period.  ``agg`` is ``max`` or ``sum``; nulls are ignored.  ``extra``
    adds further aggregates computed in the same pass.
    """
    fn = {"max": F.max, "sum": F.sum}[agg]
    cols = []
    for p in periods:
        in_period = F.col(period) == F.lit(p)
        cols.append(fn(F.when(in_period, F.col(measure))).alias(f"{prefix}{p}"))
        cols.append(F.max(in_period).alias(f"present_{p}"))
    return df.groupBy(*entity).agg(*cols, *extra)


def present_in_all(periods: Sequence[int]) -> Column:
    cond = F.lit(True)
    for p in periods:
        cond = cond & F.coalesce(F.col(f"present_{p}"), F.lit(False))
    return cond
