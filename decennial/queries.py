"""Named jobs over a folder of delivered tables.

Each function takes a SparkSession and the folder holding the delivered
Parquet tables and returns a DataFrame.  Jobs whose result is a published
data set write it below the session's working root and return the rows read
back, so a rerun replaces rather than adds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.plans import (analyses, areas, boundaries, districts, extracts, loads, projections,
                             segments, summaries)
from decennial.session import materialize, work_root
from decennial.sinks.writers import publish, quarantine
from decennial.sources import archives, lines
from decennial.sources.tables import Deliveries
from decennial.streaming import area_counts


def _panel(spark: SparkSession, root: str, with_division: bool = False) -> DataFrame:
    return summaries.state_summary_panel(Deliveries(spark, root), with_division)


# ------------------------------------------------------------ state panel analyses

def top_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every census row of each state that ranks in any census year's top five."""
    return publish(analyses.top_state_history(_panel(spark, root)), "top_state_history")


def region_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Population of each census region per census year."""
    return publish(analyses.region_totals_by_year(_panel(spark, root)), "region_totals_by_year")


def state_projection_2030(spark: SparkSession, root: str) -> DataFrame:
    """Observed and projected population per state, with its growth rate."""
    return publish(analyses.state_projection_2030(_panel(spark, root)), "state_projection_2030")


def fastest_growing_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by the 2000-2020 growth of their largest state; top ten."""
    out = analyses.fastest_growing_regions(_panel(spark, root), agg="max")
    return publish(out, "fastest_growing_regions")


def fastest_growing_regions_by_total(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by the 2000-2020 growth of their total population; top ten."""
    return analyses.fastest_growing_regions(_panel(spark, root), agg="sum")


def state_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every state per census year and places moved since the previous census."""
    return analyses.state_rank_changes(_panel(spark, root))


def region_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of the national population per census year."""
    return analyses.region_share_by_year(_panel(spark, root))


def division_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Population and number of states per (region, division, census year)."""
    return analyses.division_totals_by_year(_panel(spark, root, with_division=True))


def race_composition_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each race group and of Hispanic origin per state and year."""
    return analyses.race_composition_by_state(_panel(spark, root))


def hispanic_share_change_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Hispanic share per census year and its 2000-2020 change in points."""
    return analyses.hispanic_share_change_by_state(_panel(spark, root))


# ------------------------------------------------------------ summaries

def state_summary_2000(spark: SparkSession, root: str) -> DataFrame:
    """2000 state summary, kept in the summary table (rebuilt when files came in)."""
    return loads.load_state_summary(Deliveries(spark, root), 2000,
                                    _store(spark, "state_summary_table", root),
                                    _store(spark, "rejected_lines", root))


def state_summary_2010(spark: SparkSession, root: str) -> DataFrame:
    """2010 state summary, kept in the summary table (rebuilt when files came in)."""
    return loads.load_state_summary(Deliveries(spark, root), 2010,
                                    _store(spark, "state_summary_table", root),
                                    _store(spark, "rejected_lines", root))


def state_summary_2020(spark: SparkSession, root: str) -> DataFrame:
    """2020 state summary, kept in the summary table (rebuilt when files came in)."""
    return loads.load_state_summary(Deliveries(spark, root), 2020,
                                    _store(spark, "state_summary_table", root),
                                    _store(spark, "rejected_lines", root))


def state_summary_panel(spark: SparkSession, root: str) -> DataFrame:
    """The three-census panel, written as a table partitioned by year."""
    return loads.write_panel(_panel(spark, root), _store(spark, "state_summary_panel", root))


# ------------------------------------------------------------ area tables

def _area_panel(spark: SparkSession, root: str, levels=None) -> DataFrame:
    return areas.area_population_panel(Deliveries(spark, root), levels=levels)


def geography_unified(spark: SparkSession, root: str) -> DataFrame:
    """All kept geography records of the three censuses as one typed table."""
    return areas.geography_unified(Deliveries(spark, root))


def area_population_panel(spark: SparkSession, root: str) -> DataFrame:
    """Population of every area per census year, keyed by a stable area code."""
    return _area_panel(spark, root)


def tract_projection_2030(spark: SparkSession, root: str) -> DataFrame:
    """Observed and projected 2030 population of every tract, with its growth rate."""
    return areas.tract_projection_2030(_area_panel(spark, root, [L.TRACT_LEVEL]))


def consistent_projection_2030(spark: SparkSession, root: str) -> DataFrame:
    """2030 populations of states, counties and tracts that add up at every level."""
    return projections.consistent_projection(areas.area_population_panel(
        Deliveries(spark, root), levels=[L.STATE_LEVEL, L.COUNTY_LEVEL, L.TRACT_LEVEL], extra=["state_code", "county"]))


def tract_growth_by_density_band(spark: SparkSession, root: str) -> DataFrame:
    """Tract growth (2000-2020) of each jurisdiction by population density in 2000."""
    return areas.tract_growth_by_density_band(_area_panel(spark, root, [L.TRACT_LEVEL]))


def tract_growth_top10_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest-growing tracts (2000-2020) of each jurisdiction."""
    return areas.tract_growth_top10_per_state(_area_panel(spark, root, [L.TRACT_LEVEL]))


def county_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked within their jurisdiction by 2000-2020 growth."""
    return areas.county_growth_ranking(_area_panel(spark, root, [L.COUNTY_LEVEL]))


def county_rollup_from_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block population and housing units summed to counties per year."""
    return areas.county_rollup_from_blocks(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def county_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported county population against the sum of its blocks, per year."""
    return areas.county_reconciliation(
        _area_panel(spark, root, [L.COUNTY_LEVEL, L.BLOCK_LEVEL]))


def state_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported jurisdiction population against the sum of its blocks, per year."""
    return areas.state_reconciliation(_area_panel(spark, root, [L.STATE_LEVEL, L.BLOCK_LEVEL]))


def population_density_by_county(spark: SparkSession, root: str) -> DataFrame:
    """People per square kilometre of land per county and year, from blocks."""
    return areas.population_density_by_county(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def population_center_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Population-weighted centre of each jurisdiction per year, from blocks."""
    return areas.population_center_by_state(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def empty_blocks_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of blocks without residents per jurisdiction and year."""
    return areas.empty_blocks_share(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def largest_blocks_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The five most populous blocks of each jurisdiction and year."""
    return areas.largest_blocks_per_state(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def block_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of block population."""
    return areas.block_population_quantiles(_area_panel(spark, root, [L.BLOCK_LEVEL]))


def area_changes_between_censuses(spark: SparkSession, root: str) -> DataFrame:
    """Tracts and blocks present in one census but not the next."""
    return areas.area_changes_between_censuses(
        _area_panel(spark, root, [L.TRACT_LEVEL, L.BLOCK_LEVEL]))


def areas_per_state_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct areas per census year, jurisdiction and summary level."""
    return areas.areas_per_state_level(lines.geography_lines(Deliveries(spark, root), keep=()))


def first_records_per_file(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The n lowest record numbers per census year and jurisdiction."""
    return areas.first_records_per_file(lines.geography_lines(Deliveries(spark, root), keep=()), n)


def approx_distinct_areas(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct areas per census year and jurisdiction (HLL sketch)."""
    geo = lines.geography_lines(Deliveries(spark, root), keep=())
    return areas.approx_distinct_areas(geo)


# ------------------------------------------------------------ checks


# ------------------------------------------------------------ extracts

def detailed_extract_2010(spark: SparkSession, root: str) -> DataFrame:
    """2010 detailed extract, kept in the extract table (rebuilt when files came in)."""
    return loads.load_detailed_extract(Deliveries(spark, root), 2010,
                                       _store(spark, "detailed_extract_table", root),
                                       _store(spark, "rejected_lines", root))


def detailed_extract_2020(spark: SparkSession, root: str) -> DataFrame:
    """2020 detailed extract, kept in the extract table (rebuilt when files came in)."""
    return loads.load_detailed_extract(Deliveries(spark, root), 2020,
                                       _store(spark, "detailed_extract_table", root),
                                       _store(spark, "rejected_lines", root))


def detailed_extract_all_levels_2020(spark: SparkSession, root: str) -> DataFrame:
    """The 2020 detailed extract for every summary level."""
    return extracts.detailed_extract(Deliveries(spark, root), 2020, levels=None)


def adult_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each jurisdiction's population aged 18 and over (2010, 2020)."""
    return extracts.adult_share_by_state(Deliveries(spark, root))


def housing_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Housing units, occupied and vacant, per jurisdiction (2010, 2020)."""
    return extracts.housing_by_state(Deliveries(spark, root))


def housing_vacancy_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Vacant share of housing units per county, from blocks (2010, 2020)."""
    return extracts.housing_vacancy_by_county(Deliveries(spark, root))


def group_quarters_by_state_2020(spark: SparkSession, root: str) -> DataFrame:
    """Group-quarters population by type per jurisdiction in 2020."""
    return extracts.group_quarters_by_state(Deliveries(spark, root), 2020)


# ------------------------------------------------------------ pages and archives


def archive_members_expand(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every readable archive; unreadable archives go to quarantine."""
    d = Deliveries(spark, root)
    quarantine(archives.unreadable_archives(d.archives), "unreadable_archives")
    return archives.archive_member_lines(d.archives)


# ------------------------------------------------------------ segments

def segment_lines_tolerant_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every count line parsed tolerantly into a count array."""
    return segments.segment_lines_tolerant_parse(Deliveries(spark, root))


def segment_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per count cell of every kept, de-duplicated count line."""
    d = Deliveries(spark, root)
    return segments.segment_counts_long(d, d.layout_fields)


# ------------------------------------------------------------ resumable loads and exports

# Layout version of the written stores; a new layout gets new folders.
STORE_VERSION = "v2"


def _store(spark: SparkSession, name: str, root: str) -> str:
    """Store folder of one job and one input folder (stores never mix inputs)."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/stores/{STORE_VERSION}/{name}/source={source}"


def full_width_geo_2010(spark: SparkSession, root: str) -> DataFrame:
    """2010 geography lines as per-jurisdiction tables of text fields, resumably."""
    d = Deliveries(spark, root)
    fields = loads.layout(d.layout_fields, 2010, "geo")
    rows = loads.full_width_geo_rows(d)
    files = loads.first_copies(d.geo_lines.where(F.col("census_year") == 2010))
    table = loads.convert_full_width(_store(spark, "full_width_geo_2010", root), rows, files,
                                     lambda found: loads.geo_fields(found, fields))
    return table.select("jurisdiction", "source_path", "line_no",
                        *[F.col(f"`{f[1]}`") for f in fields])


def _full_width_segment(spark: SparkSession, root: str, segment: int) -> DataFrame:
    d = Deliveries(spark, root)
    fields = loads.layout(d.layout_fields, 2010, f"segment{segment}")
    rows = loads.full_width_segment_rows(d, segment)
    files = loads.first_copies(d.count_lines.where((F.col("census_year") == 2010) & (F.col("segment") == segment)))
    table = loads.convert_full_width(_store(spark, f"full_width_segment{segment}_2010", root), rows, files,
                                     lambda found: loads.segment_fields(found, fields))
    return loads.segment_long(table, fields)


def full_width_segment1_2010(spark: SparkSession, root: str) -> DataFrame:
    """2010 segment-1 lines converted per jurisdiction, as (line, position) rows."""
    return _full_width_segment(spark, root, 1)


def full_width_segment2_2010(spark: SparkSession, root: str) -> DataFrame:
    """2010 segment-2 lines converted per jurisdiction, as (line, position) rows."""
    return _full_width_segment(spark, root, 2)


def incremental_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Line files loaded once each into the line store; reruns add nothing."""
    return loads.incremental_file_load(Deliveries(spark, root), _store(spark, "line_store", root))


def summary_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """State summary table kept current by keyed merges of new loads."""
    return loads.summary_upsert_merge(Deliveries(spark, root), _store(spark, "state_summary", root))


def summary_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Panel published as labelled CSV per year, and read back."""
    return loads.summary_csv_export(_panel(spark, root), f"{work_root(spark)}/exports/summary_csv")


def publish_analysis_results(spark: SparkSession, root: str) -> DataFrame:
    """The four analyses published as named result sets."""
    return loads.publish_analysis_results(_panel(spark, root))


# ------------------------------------------------------------ streaming

def area_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed area population table over the delivered line files."""
    return area_counts.area_counts_stream(spark, root, _store(spark, "area_counts_stream", root))


# ------------------------------------------------------------ further area analyses

def county_growth_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Each county's share of its jurisdiction's 2000-2020 population change."""
    return areas.county_growth_contributions(_area_panel(spark, root, [L.COUNTY_LEVEL]))


def tract_population_density(spark: SparkSession, root: str) -> DataFrame:
    """People per square kilometre for every tract and census year."""
    return areas.tract_population_density(_area_panel(spark, root, [L.TRACT_LEVEL]))


# ------------------------------------------------------------ results for other tools


# ------------------------------------------------------------ seats, districts and boundaries

def seat_apportionment(spark: SparkSession, root: str, seats: int = districts.SEATS) -> DataFrame:
    """House seats of every jurisdiction per census year, and their change."""
    return districts.seat_apportionment(_panel(spark, root), seats)


def _seats_2020(spark: SparkSession, root: str) -> DataFrame:
    # A year's seats follow from that year's populations alone.
    return materialize(districts.seat_apportionment(summaries.state_summary(Deliveries(spark, root), 2020)))


def district_plan_2020(spark: SparkSession, root: str) -> DataFrame:
    """The district of every 2020 block, one district per seat and of nearly equal population."""
    blocks = areas.area_population_panel(Deliveries(spark, root), (2020,), [L.BLOCK_LEVEL])
    return districts.district_plan(blocks, _seats_2020(spark, root))


def district_profile_2020(spark: SparkSession, root: str) -> DataFrame:
    """Size and adult population of every district of the 2020 plan."""
    extract = extracts.detailed_extract(Deliveries(spark, root), 2020, levels=(L.BLOCK_LEVEL,))
    return districts.district_profile(district_plan_2020(spark, root), _seats_2020(spark, root), extract)


def tract_history_on_2020_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Population of every 2020 tract in 2000, 2010 and 2020, on the same ground."""
    blocks = areas.area_population_panel(Deliveries(spark, root), levels=[L.BLOCK_LEVEL],
                                         extra=["state_code", "county", "tract"])
    return boundaries.tract_history(blocks.withColumn("tract_code", F.concat_ws("", "state_code", "county", "tract")))


def segregation_by_county(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly groups are spread over each county's block groups, per census year."""
    return areas.segregation_by_county(Deliveries(spark, root))
