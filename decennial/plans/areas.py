"""Area-level tables: unified geography, the area population panel and the
block, tract and county analyses built on it.

The area panel joins every kept geography line (all levels, three censuses)
to the ``P0010001`` cell of its segment-1 line on (year, state, logrecno).
Both sides are hash-partitioned on that key, which has one value per area,
so a jurisdiction that holds a large share of the rows still spreads over
all partitions.  Roll-ups to counties and states are grouped aggregations
with map-side partial aggregation, which also absorbs a dominant state.
Per-state top-k uses ``row_number() <= k`` (partial group limit before the
shuffle); quantiles and distinct counts use mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.fields import area_code
from decennial.functions.growth import growth_rate, pct_growth, projection, safe_share
from decennial.operators.ranking import align_periods, present_in_all, rank_within, top_k_per_group
from decennial.session import materialize
from decennial.sources import lines
from decennial.sources.tables import Deliveries

YEARS = L.CENSUS_YEARS
UNIFIED_COLUMNS = ("year", "state", "logrecno", "summary_level", "region", "division",
                   "state_code", "county", "cousub", "tract", "block_group", "block", "name",
                   "pop100", "hu100", "land_area", "water_area", "latitude", "longitude")
AREA_PANEL_COLUMNS = ("year", "state", "summary_level", "area_code", "logrecno", "name",
                      "total_population", "pop100", "hu100", "land_area", "latitude",
                      "longitude")


def geography_unified(d: Deliveries, years: Sequence[int] = YEARS) -> DataFrame:
    """All kept geography records of the censuses in one typed table."""
    return lines.geography(d, tuple(years)).select(*UNIFIED_COLUMNS)


def area_population_panel(d: Deliveries, years: Sequence[int] = YEARS,
                          levels: Sequence[int] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Population of every area per census year, keyed by a stable area code.

    ``levels`` optionally restricts the summary levels; the filter is applied
    before any shuffle.  ``extra`` names further geography columns to return.
    """
    geo = lines.geography(d, tuple(years), None if levels is None else tuple(levels))
    geo = geo.withColumn("area_code", area_code(
        F.col("summary_level"), F.col("state_code"), F.col("county"), F.col("cousub"),
        F.col("tract"), F.col("block_group"), F.col("block")))
    joined = lines.attach_counts(geo, d, {"total_population": "P0010001"}, tuple(years))
    return joined.select(*AREA_PANEL_COLUMNS, *extra)


def _county_code(df: DataFrame) -> DataFrame:
    return df.withColumn("county_code", F.substring("area_code", 4, 5))


def tract_projection_2030(area_panel: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """Four rows per tract (three observed, one projected) with a growth rate."""
    p0, p1, p2 = periods
    tracts = area_panel.where((F.col("summary_level") == L.TRACT_LEVEL)
                              & F.col("total_population").isNotNull())
    wide = align_periods(tracts, ["area_code"], "year", "total_population", periods, agg="max",
                         extra=[F.max_by("state", "year").alias("state")])
    wide = wide.where(present_in_all(periods))
    a, b, c = (F.col(f"p{p}") for p in periods)
    wide = wide.select("area_code", "state", a.alias("q0"), b.alias("q1"), c.alias("q2"),
                       growth_rate(a, b, c).alias("growth_rate"),
                       projection(a, b, c).alias("q3"))
    nxt = p2 + (p2 - p1)
    points = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"q{i}").alias("population"))
                       for i, y in enumerate((p0, p1, p2, nxt))])
    return wide.select("area_code", "state", "growth_rate", F.inline(points)).select(
        "area_code", "state", F.col("population").cast("bigint").alias("population"),
        "growth_rate", F.col("year").cast("int").alias("year"))


def _growth_pairs(area_panel: DataFrame, level: int, first: int, last: int) -> DataFrame:
    rows = area_panel.where((F.col("summary_level") == level)
                            & F.col("total_population").isNotNull()
                            & F.col("year").isin(first, last))
    wide = rows.groupBy("area_code").agg(
        F.max(F.when(F.col("year") == first, F.col("total_population"))).alias(f"population_{first}"),
        F.max(F.when(F.col("year") == last, F.col("total_population"))).alias(f"population_{last}"),
        F.max(F.when(F.col("year") == last, F.col("state"))).alias("state_last"),
        F.max(F.when(F.col("year") == first, F.col("state"))).alias("state_first"),
        F.max(F.when(F.col("year") == last, F.col("name"))).alias("name_last"),
        F.max(F.when(F.col("year") == first, F.col("name"))).alias("name_first"))
    return wide.where(F.col(f"population_{first}").isNotNull()
                      & F.col(f"population_{last}").isNotNull()
                      & (F.col(f"population_{first}") > 0))


def tract_growth_top10_per_state(area_panel: DataFrame, k: int = 10, first: int = 2000,
                                 last: int = 2020) -> DataFrame:
    """The ``k`` fastest-growing tracts of each jurisdiction over the span."""
    wide = _growth_pairs(area_panel, L.TRACT_LEVEL, first, last)
    wide = wide.select(F.coalesce("state_last", "state_first").alias("state"), "area_code",
                       f"population_{first}", f"population_{last}",
                       pct_growth(F.col(f"population_{first}"), F.col(f"population_{last}"),
                                  None).alias("pct_growth"))
    top = top_k_per_group(wide, ["state"], [F.col("pct_growth").desc(), F.col("area_code").asc()], k)
    return top.select("state", F.col("rank").cast("int").alias("rank"), "area_code",
                      f"population_{first}", f"population_{last}", "pct_growth")


def county_growth_ranking(area_panel: DataFrame, first: int = 2000, last: int = 2020) -> DataFrame:
    """Counties of each jurisdiction ranked by growth over the span (one decimal)."""
    wide = _growth_pairs(area_panel, L.COUNTY_LEVEL, first, last)
    wide = wide.select(F.coalesce("state_last", "state_first").alias("state"), "area_code",
                       F.coalesce("name_last", "name_first").alias("name"),
                       f"population_{first}", f"population_{last}",
                       pct_growth(F.col(f"population_{first}"), F.col(f"population_{last}"),
                                  1).alias("pct_growth"))
    ranked = rank_within(wide, ["state"], [F.col("pct_growth").desc(), F.col("area_code").asc()])
    return ranked.select("state", "area_code", "name", f"population_{first}",
                         f"population_{last}", "pct_growth",
                         F.col("rank").cast("int").alias("rank"))


def blocks(area_panel: DataFrame) -> DataFrame:
    return area_panel.where(F.col("summary_level") == L.BLOCK_LEVEL)


def county_rollup_from_blocks(area_panel: DataFrame) -> DataFrame:
    """Block populations and housing units summed to counties per year."""
    b = _county_code(blocks(area_panel))
    return b.groupBy("year", "county_code").agg(
        F.max("state").alias("state"), F.count(F.lit(1)).alias("blocks"),
        F.sum("total_population").alias("population"),
        F.sum("hu100").alias("housing_units")).select(
        "year", "state", "county_code", "blocks", "population", "housing_units")


def _reported_and_summed(areas: DataFrame, level: int, *key: str) -> DataFrame:
    """Population reported at ``level`` and that of the blocks, per key, in one pass."""
    is_block = F.col("summary_level") == L.BLOCK_LEVEL
    people = lambda which: F.sum(F.when(which, F.col("total_population")))
    return areas.where(F.col("summary_level").isin(level, L.BLOCK_LEVEL)).groupBy(*key).agg(
        F.coalesce(F.max(F.when(~is_block, F.col("state"))), F.max("state")).alias("area_state"),
        people(~is_block).alias("reported_population"), people(is_block).alias("block_population"),
        F.count_if(is_block).alias("blocks")).withColumn(
        "difference", F.col("reported_population") - F.col("block_population"))


def county_reconciliation(area_panel: DataFrame) -> DataFrame:
    """Reported county population against the sum of its blocks, per year."""
    return _reported_and_summed(_county_code(area_panel), L.COUNTY_LEVEL, "year", "county_code").select(
        "year", "county_code", F.col("area_state").alias("state"), "reported_population", "block_population", "difference")


def state_reconciliation(area_panel: DataFrame) -> DataFrame:
    """Reported state population against the sum of its blocks, per year."""
    return _reported_and_summed(area_panel, L.STATE_LEVEL, "year", "state").select(
        "year", "state", "reported_population", "block_population", "blocks", "difference")


def population_density_by_county(area_panel: DataFrame) -> DataFrame:
    """People per square kilometre of land per county and year, from blocks."""
    b = _county_code(blocks(area_panel))
    agg = b.groupBy("year", "county_code").agg(
        F.max("state").alias("state"), F.sum("total_population").alias("population"),
        (F.sum("land_area").cast("double") / F.lit(1_000_000.0)).alias("land_km2"))
    return agg.select("year", "county_code", "state", "population", "land_km2",
                      safe_share(F.col("population"), F.col("land_km2")).alias("density"))


def population_center_by_state(area_panel: DataFrame) -> DataFrame:
    """Population-weighted mean coordinates of each jurisdiction per year."""
    b = blocks(area_panel).where(
        (F.col("total_population") > 0) & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull())
    pop = F.col("total_population").cast("double")
    agg = b.groupBy("year", "state").agg(
        F.sum("total_population").alias("population"),
        F.sum(pop * F.col("latitude")).alias("_lat"), F.sum(pop * F.col("longitude")).alias("_lon"))
    return agg.select("year", "state", "population",
                      (F.col("_lat") / F.col("population")).alias("center_latitude"),
                      (F.col("_lon") / F.col("population")).alias("center_longitude"))


def empty_blocks_share(area_panel: DataFrame) -> DataFrame:
    """Share of blocks without residents per jurisdiction and year."""
    b = blocks(area_panel).where(F.col("total_population").isNotNull())
    agg = b.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("total_population") == 0, 1)).alias("empty_blocks"))
    return agg.select("year", "state", "blocks", "empty_blocks",
                      (F.col("empty_blocks") / F.col("blocks")).alias("empty_share"))


def largest_blocks_per_state(area_panel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most populous blocks of each jurisdiction and year."""
    b = blocks(area_panel).where(F.col("total_population").isNotNull())
    top = top_k_per_group(b, ["year", "state"],
                          [F.col("total_population").desc(), F.col("area_code").asc()], k)
    return top.select("year", "state", F.col("rank").cast("int").alias("rank"), "area_code",
                      "name", "total_population")


def block_population_quantiles(area_panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of block population.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    at most 1/accuracy of the group size, far inside the 1% allowed.
    """
    b = blocks(area_panel).where(F.col("total_population").isNotNull())
    agg = b.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.percentile_approx("total_population", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("year", "state", "blocks",
                      F.col("_q")[0].alias("median_population"),
                      F.col("_q")[1].alias("p90_population"))


def area_changes_between_censuses(area_panel: DataFrame,
                                  pairs: Sequence[tuple[int, int]] = ((2000, 2010), (2010, 2020)),
                                  levels: Sequence[int] = (L.TRACT_LEVEL, L.BLOCK_LEVEL)) -> DataFrame:
    """Tracts and blocks present in one census but not the next.

    One aggregation per area code records presence and population in every
    year; each census pair is then read off the aggregated row.
    """
    years = sorted({y for pair in pairs for y in pair})
    rows = area_panel.where(F.col("summary_level").isin(list(levels))
                            & F.col("year").isin(years))
    per_area = rows.groupBy("area_code").agg(
        F.max_by("state", "year").alias("state"),
        F.max_by("summary_level", "year").alias("summary_level"),
        *[F.max(F.col("year") == y).alias(f"in_{y}") for y in years],
        *[F.max(F.when(F.col("year") == y, F.col("total_population"))).alias(f"pop_{y}")
          for y in years])
    changes = F.array(*[F.struct(
        F.lit(a).alias("from_year"), F.lit(b).alias("to_year"),
        F.when(F.col(f"in_{b}") & ~F.col(f"in_{a}"), F.lit("added"))
         .when(F.col(f"in_{a}") & ~F.col(f"in_{b}"), F.lit("removed")).alias("change"),
        F.when(F.col(f"in_{a}"), F.col(f"pop_{a}")).otherwise(F.col(f"pop_{b}")).alias("population"))
        for a, b in pairs])
    for y in years:
        per_area = per_area.withColumn(f"in_{y}", F.coalesce(F.col(f"in_{y}"), F.lit(False)))
    out = per_area.select("area_code", "state", "summary_level", F.inline(changes))
    return out.where(F.col("change").isNotNull()).select(
        "from_year", "to_year", "area_code", "state", "summary_level", "change", "population")


def areas_per_state_level(geo: DataFrame) -> DataFrame:
    """Distinct record numbers per (year, jurisdiction, summary level).

    Repeated lines do not change a distinct count, so ``geo`` may hold the
    kept lines with their copies (no de-duplicating shuffle needed).
    """
    return geo.groupBy("year", "state", "summary_level").agg(
        F.count_distinct("logrecno").alias("areas"))


def first_records_per_file(geo_lines: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` records with the smallest record number per year and jurisdiction.

    ``geo_lines`` are kept lines with copies and a ``line_hash``.  Identical
    lines share a dense rank, so ``dense_rank <= n`` (limited per task before
    the shuffle) keeps every copy of the first ``n`` distinct lines; the
    small result is then de-duplicated.
    """
    keyed = geo_lines.withColumn("_recno", F.col("logrecno").try_cast("bigint"))
    w = Window.partitionBy("year", "state").orderBy(
        F.col("_recno").asc_nulls_last(), F.col("logrecno").asc(), F.col("line_hash"))
    top = keyed.withColumn("_pos", F.dense_rank().over(w)).where(F.col("_pos") <= n)
    return top.dropDuplicates(["year", "state", "line_hash", "logrecno"]).select(
        "year", "state", "logrecno", "summary_level", "name")


def approx_distinct_areas(geo: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct record numbers per year and jurisdiction.

    Uses mergeable HLL sketches: exact while the sketch is in its small
    (list) mode, and about 0.8% relative standard error with 2^14 buckets.
    Per-partition sketches are merged after the shuffle, so the work stays
    flat even when one jurisdiction dominates.
    """
    return geo.groupBy("year", "state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("logrecno", lg_config_k)).alias("approx_areas"))


def region_consistency_check(geo_state_lines: DataFrame) -> DataFrame:
    """Jurisdictions whose level-040 lines carry more than one region code."""
    regions = geo_state_lines.where(F.col("region").isNotNull()).groupBy("state").agg(
        F.array_sort(F.collect_set("region")).alias("regions"))
    return regions.where(F.size("regions") > 1)


def county_growth_contributions(area_panel: DataFrame, first: int = 2000,
                                last: int = 2020) -> DataFrame:
    """Each county's part of its jurisdiction's population change over the span.

    Counties (level 050) with a population in both years; ``state_change`` is
    the sum of the changes of those counties, and ``share_of_state_change``
    the county's change divided by it (null when it is 0).
    """
    rows = area_panel.where((F.col("summary_level") == L.COUNTY_LEVEL)
                            & F.col("total_population").isNotNull()
                            & F.col("year").isin(first, last))
    wide = rows.groupBy("area_code").agg(
        F.max(F.when(F.col("year") == first, F.col("total_population"))).alias(f"population_{first}"),
        F.max(F.when(F.col("year") == last, F.col("total_population"))).alias(f"population_{last}"),
        F.max_by("state", "year").alias("state"), F.max_by("name", "year").alias("name"))
    wide = wide.where(F.col(f"population_{first}").isNotNull()
                      & F.col(f"population_{last}").isNotNull())
    wide = wide.withColumn("change", F.col(f"population_{last}") - F.col(f"population_{first}"))
    per_state = wide.groupBy("state").agg(F.sum("change").alias("state_change"))
    out = wide.join(per_state, "state")
    return out.select("state", "area_code", "name", f"population_{first}", f"population_{last}",
                      "change", "state_change",
                      safe_share(F.col("change"), F.col("state_change")).alias("share_of_state_change"))


def tract_population_density(area_panel: DataFrame) -> DataFrame:
    """People per square kilometre of land for every tract and census year."""
    tracts = area_panel.where(F.col("summary_level") == L.TRACT_LEVEL)
    land_km2 = F.col("land_area").cast("double") / F.lit(1_000_000.0)
    return tracts.select("year", "state", "area_code", "name", "total_population",
                         land_km2.alias("land_km2"),
                         safe_share(F.col("total_population"), land_km2).alias("density"))


def tract_growth_by_density_band(area_panel: DataFrame, limits: Sequence[float] = (50, 300, 1500),
                                 first: int = 2000, last: int = 2020) -> DataFrame:
    """Growth of each jurisdiction's tracts by how densely they were settled at first.

    A tract's band is 1 below the first of ``limits`` (people per square kilometre of
    land), and one more from each limit on; null without land.  ``growth_share`` is the
    band's part of the growth of all the jurisdiction's tracts.
    """
    before, after = f"population_{first}", f"population_{last}"
    of_year = lambda name, year: F.max(F.when(F.col("year") == year, F.col(name)))
    tracts = area_panel.where((F.col("summary_level") == L.TRACT_LEVEL) & F.col("year").isin(first, last)).groupBy("area_code").agg(
        of_year("state", last).alias("state"), of_year("land_area", first).alias("land"),
        of_year("total_population", first).alias(before), of_year("total_population", last).alias(after))
    density = safe_share(F.col(before) * 1_000_000, F.col("land"))
    band = sum((F.when(density >= limit, 1).otherwise(0) for limit in limits), F.lit(1))
    bands = tracts.where(F.col(before).isNotNull() & F.col(after).isNotNull()).groupBy(
        "state", F.when(density.isNotNull(), band).cast("int").alias("density_band")).agg(
        F.count("*").alias("tracts"), F.sum(before).alias(before), F.sum(after).alias(after)).withColumn(
        "growth", F.col(after) - F.col(before))
    return bands.select("state", "density_band", "tracts", before, after, "growth",
                        pct_growth(F.col(before), F.col(after), None).alias("pct_growth"),
                        safe_share(F.col("growth"), F.sum("growth").over(Window.partitionBy("state"))).alias("growth_share"))


# Groups whose spread over a county is compared with that of white residents, and their cells.
SEGREGATION_CELLS = {"white": "P0020005", "african_american": "P0020006", "asian": "P0020008", "hispanic": "P0020002"}


def segregation_by_county(d: Deliveries, years: Sequence[int] = YEARS) -> DataFrame:
    """Index of dissimilarity of each group per county and year, from its block groups.

    It is half the sum of the differences between a block group's shares of the county's
    group members and of its white residents: 0 if spread alike, 1 if fully apart.
    """
    geo = materialize(lines.geography(d, tuple(years), (L.BLOCK_GROUP_LEVEL,)).select(
        "year", "state", "logrecno", F.concat(F.coalesce("state_code", F.lit("")), F.coalesce("county", F.lit("")))
        .alias("county_code")))
    units = lines.attach_counts(geo, d, SEGREGATION_CELLS, tuple(years), restrict=True).where(F.col("white").isNotNull())
    # A county has at most some thousand block groups.
    county = Window.partitionBy("year", "county_code")
    shares = units.select("year", "county_code", "state", *[
        F.try_divide(F.col(group), F.sum(group).over(county)).alias(group) for group in SEGREGATION_CELLS])
    apart = [(F.sum(F.abs(F.col(group) - F.col("white"))) / 2).alias(f"{group}_dissimilarity")
             for group in SEGREGATION_CELLS if group != "white"]
    return shares.groupBy("year", "county_code").agg(
        F.max("state").alias("state"), F.count("*").alias("block_groups"), *apart)
