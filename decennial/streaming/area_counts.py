"""Incremental area population table over arriving geography and count lines.

Geography lines and segment-1 count lines are read as file streams, parsed
and validated with the same rules as the batch jobs, and turned into one
stream of per-area facts keyed by (year, state, logrecno): a geography line
contributes the area's level and name, a count line its population.  A
streaming aggregation keeps the latest facts per area in the state store
(update mode), and every micro-batch upserts the changed areas into a keyed
table, so the table is current after each batch and a restarted query
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decennial.functions.fields import cut_one_cr, latin1
from decennial.sinks.stores import KeyedTable
from decennial.sources import lines

AREA_KEY = ["year", "state", "logrecno"]


def _geo_facts(geo_stream: DataFrame, year: int) -> DataFrame:
    text = geo_stream.where(F.col("census_year") == year).select(
        "loaded_at", cut_one_cr(latin1("line")).alias("text"))
    parsed = lines.parse_geo(text, year, keep=("loaded_at",))
    return parsed.select(*AREA_KEY, "summary_level", "name",
                         F.lit(None).cast("bigint").alias("total_population"), "loaded_at")


def _count_facts(count_stream: DataFrame, year: int) -> DataFrame:
    text = count_stream.where((F.col("census_year") == year) & (F.col("segment") == 1)).select(
        "loaded_at", cut_one_cr("line").alias("text"))
    kept = text.where(F.col("text").rlike(lines.count_line_pattern(year, 1)))
    parsed = lines.parse_counts(kept, year, 1, {"total_population": "P0010001"},
                                keep=("loaded_at",))
    return parsed.select(*AREA_KEY, F.lit(None).cast("int").alias("summary_level"),
                         F.lit(None).cast("string").alias("name"), "total_population",
                         "loaded_at")


def area_facts(geo_stream: DataFrame, count_stream: DataFrame,
               years=(2010, 2020)) -> DataFrame:
    """Union of per-area facts from both streams."""
    parts = [_geo_facts(geo_stream, y) for y in years] + [_count_facts(count_stream, y) for y in years]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def area_table(facts: DataFrame) -> DataFrame:
    """Latest known level, name and population per area."""
    return facts.groupBy(*AREA_KEY).agg(
        F.max_by("summary_level", F.when(F.col("summary_level").isNotNull(), F.col("loaded_at")))
        .alias("summary_level"),
        F.max_by("name", F.when(F.col("summary_level").isNotNull(), F.col("loaded_at")))
        .alias("name"),
        F.max_by("total_population",
                 F.when(F.col("total_population").isNotNull(), F.col("loaded_at")))
        .alias("total_population"),
        F.max("loaded_at").alias("last_loaded_at"))


def _file_stream(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    # The pattern stands in the path, so it finds single files as well as tables
    # stored as folders of part files.
    path = f"{folder}/{name_glob}"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", 64).parquet(path))


def run_area_counts_stream(spark: SparkSession, folder: str, table_path: str,
                           checkpoint_path: str, geo_glob: str = "geo_lines*.parquet",
                           count_glob: str = "count_lines*.parquet") -> DataFrame:
    """Process all line files available now in ``folder``; return the area table.

    The globs match files or folders of part files; new files are picked up by
    the next run.
    """
    geo = _file_stream(spark, folder, geo_glob)
    counts = _file_stream(spark, folder, count_glob)
    # Partitioned by (year, state): a micro-batch rewrites only the partitions
    # of the jurisdictions whose lines it carries.
    table = KeyedTable(spark, table_path, AREA_KEY, partition_by=["year", "state"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (mark and merge): keep it cached for
        # this call instead of recomputing the aggregation.
        batch = batch.persist()
        try:
            mark = batch.agg(F.max("last_loaded_at")).first()[0]
            table.merge(batch, mark)
        finally:
            batch.unpersist()

    query = (area_table(area_facts(geo, counts)).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.table().select(*AREA_KEY, "summary_level", "name", "total_population",
                                "last_loaded_at")


def area_counts_stream(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """The area table of the delivered line files below ``root``."""
    return run_area_counts_stream(spark, root.rstrip("/"), f"{out_root}/table",
                                  f"{out_root}/checkpoint")

