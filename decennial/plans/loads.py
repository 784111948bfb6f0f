"""Resumable loads and exports: full-width conversions, the line store, the
merged summary table, CSV export and publishing of the analyses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial.functions.fields import cut_one_cr, latin1
from decennial.plans import analyses, extracts, quality, summaries
from decennial.sinks.stores import FileStore, KeyedTable, RebuiltTable
from decennial.session import materialize
from decennial.sinks.writers import publish, replace_partitions
from decennial.sources import lines
from decennial.sources.tables import Deliveries


def first_copies(df: DataFrame, path: str = "source_path") -> DataFrame:
    """(path, loaded_at) of the earliest copy of every file."""
    return df.groupBy(path).agg(F.min("loaded_at").alias("loaded_at"))


def jurisdiction_from_path(path: F.Column) -> F.Column:
    """Two-letter jurisdiction folder of a delivery path, lower case
    (``pl2010/batch003/ab2010.pl/abgeo2010.pl`` -> ``ab``)."""
    return F.lower(F.regexp_extract(path, r"([A-Za-z]{2})\d{4}\.pl/[^/]*$", 1))


# ------------------------------------------------------------ full-width conversions

def layout(layout_fields: DataFrame, year: int, record_type: str) -> list[tuple]:
    """(position, field_name, start, width) of one layout, in order.

    Layouts are small fixed-size tables (at most a few hundred fields), read
    once to build the column list of the converted tables.
    """
    rows = (layout_fields.where((F.col("census_year") == year)
                                & (F.col("record_type") == record_type))
            .select("position", "field_name", "start", "width").orderBy("position").collect())
    return [tuple(r) for r in rows]


def _first_copy_lines(delivered: DataFrame, text: F.Column) -> DataFrame:
    """Every non-empty line of each file's earliest copy, its text in ``_t``."""
    rows = delivered.join(first_copies(delivered), ["source_path", "loaded_at"], "left_semi").select(
        F.coalesce(jurisdiction_from_path(F.col("source_path")), F.lit("")).alias("jurisdiction"), "source_path",
        "line_no", "loaded_at", text.alias("_t"))
    return rows.where(F.length("_t") > 0)


def full_width_geo_rows(d: Deliveries, year: int = 2010) -> DataFrame:
    """Every non-empty geography line of each file's earliest copy (see :func:`geo_fields`)."""
    return _first_copy_lines(d.geo_lines.where(F.col("census_year") == year),
                             F.substring(cut_one_cr(latin1("line")), 1, L.GEO_LINE_LENGTH))


def geo_fields(rows: DataFrame, fields: list[tuple]) -> DataFrame:
    """Geography lines with one text column per field."""
    return rows.select("jurisdiction", "source_path", "line_no", "loaded_at",
                       *[F.substring("_t", start, width).alias(name)
                         for _, name, start, width in fields])


def full_width_segment_rows(d: Deliveries, segment: int, year: int = 2010) -> DataFrame:
    """Every non-empty count line of each file's earliest copy (see :func:`segment_fields`)."""
    return _first_copy_lines(d.count_lines.where((F.col("census_year") == year) & (F.col("segment") == segment)),
                             cut_one_cr("line"))


def segment_fields(rows: DataFrame, fields: list[tuple], year: int = 2010) -> DataFrame:
    """Count lines split on every separator, one text column per field."""
    sep = "\\" + L.segment_separator(year) if year == L.DELIMITED_YEAR else ","
    cells = F.split("_t", sep, -1)
    return rows.select("jurisdiction", "source_path", "line_no", "loaded_at",
                       *[F.get(cells, position - 1).alias(name)
                         for position, name, _, _ in fields])


def convert_full_width(store_path: str, rows: DataFrame, files: DataFrame,
                       widen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load the lines of ``files`` (path and load time), converted by ``widen``,
    into a per-jurisdiction store, skipping converted files.

    The store is partitioned by the jurisdiction's two letters, in a column
    named ``jurisdiction`` because the geography layout has its own ``STATE``
    field and column names are case-insensitive.
    """
    store = FileStore(rows.sparkSession, store_path)
    store.load(rows, files, partition_by=["jurisdiction"], widen=widen)
    return store.table()


def segment_long(wide: DataFrame, fields: list[tuple]) -> DataFrame:
    """Wide converted segment rows as one row per (line, layout position)."""
    positions = F.array(*[F.lit(position) for position, *_ in fields])
    names = F.array(*[F.lit(name) for _, name, *_ in fields])
    # The cells are gathered first, so that each row made of them carries a few columns only.
    cells = wide.select(F.col("jurisdiction").alias("state"), "source_path", "line_no",
                        F.array(*[F.col(f"`{name}`") for _, name, *_ in fields]).alias("_cells"))
    return cells.select("state", "source_path", "line_no", F.posexplode_outer("_cells").alias("_i", "value")).select(
        "state", "source_path", "line_no", F.get(positions, "_i").cast("int").alias("position"),
        F.get(names, "_i").alias("field_name"), "value")


# ------------------------------------------------------------ line store

def line_store_rows(d: Deliveries) -> DataFrame:
    """Lines of every delivered line file, geography decoded as ISO-8859-1."""
    geo = d.geo_lines.select("source_path", "census_year", F.lit(None).cast("int").alias("segment"),
                             "line_no", "loaded_at", latin1("line").alias("line"))
    cnt = d.count_lines.select("source_path", "census_year", "segment", "line_no", "loaded_at",
                               "line")
    return geo.unionByName(cnt)


def incremental_file_load(d: Deliveries, store_path: str) -> DataFrame:
    """Load each line file once (its earliest copy); reruns add nothing."""
    rows = line_store_rows(d)
    store = FileStore(d.spark, store_path)
    store.load(rows, first_copies(rows), partition_by=["census_year"])
    return store.table().select("source_path", "census_year", "segment", "line_no",
                                "loaded_at", "line")


# ------------------------------------------------------------ appended tables

def delivered_files(d: Deliveries, year: int) -> DataFrame:
    """(source_path, loaded_at) of all geography and count files of one year."""
    if year == 2000:
        return d.archives.select(F.col("path").alias("source_path"), F.col("fetched_at").alias("loaded_at"))
    return (d.geo_lines.where(F.col("census_year") == year).select("source_path", "loaded_at")
            .unionByName(d.count_lines.where(F.col("census_year") == year).select("source_path", "loaded_at")))


def set_aside_rejected(d: Deliveries, year: int, path: str) -> None:
    """Write the year's rejected lines, with reasons, replacing that year's rows."""
    rejected = quality.rejected_lines(d, year).withColumn("year", F.lit(year))
    replace_partitions(rejected, path, ["year"])


def load_state_summary(d: Deliveries, year: int, table_path: str, rejected_path: str) -> DataFrame:
    """One year's state summary from the summary table (partitioned by year).

    When geography or count files came in since the last run, the year's
    rejected lines are set aside and its rows replaced, so counts may arrive
    after their geography; otherwise nothing is written."""
    return _load_year(d, year, table_path, rejected_path, L.SUMMARY_COLUMNS,
                      lambda: summaries.state_summary(d, year))


def load_detailed_extract(d: Deliveries, year: int, table_path: str,
                          rejected_path: str) -> DataFrame:
    """One year's detailed extract, kept like :func:`load_state_summary`."""
    return _load_year(d, year, table_path, rejected_path, L.extract_columns(),
                      lambda: extracts.detailed_extract(d, year))


def _load_year(d: Deliveries, year: int, table_path: str, rejected_path: str, columns, build) -> DataFrame:
    table = RebuiltTable(d.spark, table_path, "year", year)
    files = table.new_files(delivered_files(d, year))
    if files is not None:
        set_aside_rejected(d, year, rejected_path)
        table.replace(build(), files)
    return table.rows().select(*columns)


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel partitioned by year (a reloaded year replaces its rows).

    Returns the written rows, computed once into the checkpoint folder."""
    out = materialize(panel)
    replace_partitions(out, path, ["year"])
    return out


# ------------------------------------------------------------ merged summary table

def summary_last_loaded(d: Deliveries) -> DataFrame:
    """(year, state, last_loaded_at): latest load of the file holding each level-040 line."""
    state_lines = lines.geography_lines(d).where(F.col("summary_level") == L.STATE_LEVEL) \
        .select("year", "state", "source_path").distinct()
    # Load times come straight from the raw tables (no parsing needed).
    files = d.geo_lines.select("source_path", "loaded_at").unionByName(
        d.archives.select(F.col("path").alias("source_path"), F.col("fetched_at").alias("loaded_at"))
    ).groupBy("source_path").agg(F.max("loaded_at").alias("last_loaded_at"))
    return state_lines.join(files, "source_path").groupBy("year", "state").agg(
        F.max("last_loaded_at").alias("last_loaded_at"))


def summary_upsert_merge(d: Deliveries, table_path: str) -> DataFrame:
    """Merge the state rows of all loads not yet merged into the keyed summary table.

    Applying pending loads in time order with the latest winning leaves, for
    every (state, year), the row built from all lines visible at its last
    load, so one merge of the current rows is equivalent and the table's
    high-water mark records the last load merged.
    """
    table = KeyedTable(d.spark, table_path, ["state", "year"], partition_by=["year"])
    mark = table.high_water_mark()
    last_load = (d.geo_lines.select("loaded_at")
                 .unionByName(d.count_lines.select("loaded_at"))
                 .unionByName(d.archives.select(F.col("fetched_at").alias("loaded_at")))
                 .agg(F.max("loaded_at")).first()[0])
    columns = [*L.SUMMARY_COLUMNS, "last_loaded_at"]
    if mark is None or (last_load is not None and last_load > mark):
        updates = summaries.state_summary_panel(d).join(summary_last_loaded(d),
                                                        ["year", "state"], "left")
        table.merge(updates.select(*columns), last_load)
    # The summary table is small: return a copy that later merges cannot change.
    return materialize(table.table().select(*columns))


# ------------------------------------------------------------ exports

def summary_csv_export(panel: DataFrame, out_path: str) -> DataFrame:
    """Write the panel as headered CSV with display labels, a folder per year;
    return the rows read back under plain column names."""
    labelled = panel.select(*[F.col(c).alias(label)
                              for c, label in zip(L.SUMMARY_COLUMNS, L.SUMMARY_DISPLAY_LABELS)])
    (labelled.withColumn("census_year", F.col("year")).write.mode("overwrite")
     .partitionBy("census_year").option("header", True).csv(out_path))
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(L.SUMMARY_EXPORT_NAMES, (
        "string", "int", "int", *["bigint"] * 10, "int")))
    back = panel.sparkSession.read.option("header", True).schema(schema).csv(out_path)
    # Held in the checkpoint folder: a later export replaces the CSV files.
    return materialize(back.select(*L.SUMMARY_EXPORT_NAMES))


def publish_analysis_results(panel: DataFrame) -> DataFrame:
    """Publish the four analyses as named result sets; returns (name, rows).

    The panel is computed once and shared by the four analyses.
    """
    panel = materialize(panel)
    results = {
        "top_state_history": analyses.top_state_history(panel),
        "region_totals_by_year": analyses.region_totals_by_year(panel),
        "state_projection_2030": analyses.state_projection_2030(panel),
        "fastest_growing_regions": analyses.fastest_growing_regions(panel),
    }
    counts = None
    for name, df in results.items():
        back = publish(df, name)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _full_width_segment_sql(segment: int, year: int = 2010) -> str:
    """DuckDB reference SQL of one full-width segment conversion, long form."""
    return rf"""
WITH seg AS (
  SELECT source_path, line_no, loaded_at, line FROM count_lines
  WHERE census_year = {year} AND segment = {segment}),
firsts AS (
  SELECT source_path, min(loaded_at) AS loaded_at FROM seg GROUP BY source_path),
kept AS (
  SELECT s.source_path, s.line_no, regexp_replace(s.line, '\r$', '') AS t
  FROM seg s JOIN firsts f ON s.source_path = f.source_path AND s.loaded_at = f.loaded_at),
names AS (
  SELECT position, field_name FROM layout_fields
  WHERE census_year = {year} AND record_type = 'segment{segment}')
SELECT lower(regexp_extract(k.source_path, '([A-Za-z]{{2}})\d{{4}}\.pl/[^/]*$', 1)) AS state,
       k.source_path, k.line_no, n.position, n.field_name,
       (string_split(k.t, ','))[n.position] AS value
FROM kept k CROSS JOIN names n
WHERE length(k.t) > 0
"""


# Reference SQL (DuckDB dialect) of the 2010 full-width segment conversions.
FULL_WIDTH_SEGMENT1_2010_SQL = _full_width_segment_sql(1)
FULL_WIDTH_SEGMENT2_2010_SQL = _full_width_segment_sql(2)
