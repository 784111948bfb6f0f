"""The raw delivery tables, read lazily from one folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("geo_lines", "count_lines", "archives", "census_pages", "jurisdictions",
          "layout_fields")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Deliveries:
    """Handle on the delivered tables below ``root``.

    * ``geo_lines``: geography lines of 2010 and 2020 (raw ISO-8859-1 bytes)
    * ``count_lines``: count-segment lines of 2010 and 2020
    * ``archives``: the 2000 ZIP deliveries
    * ``census_pages``: fetched directory and file-structure pages
    * ``jurisdictions``: the delivery list
    * ``layout_fields``: record layouts per census year and record type

    Each property is a lazy scan, so column pruning and filters reach Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.visible_until = as_of

    def as_of(self, when) -> "Deliveries":
        """The deliveries as they stood at ``when``: only lines and archives
        loaded (fetched) at or before it."""
        return Deliveries(self.spark, self.root, when)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _visible(self, df: DataFrame, time_col: str) -> DataFrame:
        if self.visible_until is None:
            return df
        return df.where(F.col(time_col) <= F.lit(self.visible_until))

    @cached_property
    def geo_lines(self) -> DataFrame:
        return self._visible(self.table("geo_lines"), "loaded_at")

    @cached_property
    def count_lines(self) -> DataFrame:
        return self._visible(self.table("count_lines"), "loaded_at")

    @cached_property
    def archives(self) -> DataFrame:
        return self._visible(self.table("archives"), "fetched_at")

    @cached_property
    def census_pages(self) -> DataFrame:
        return self.table("census_pages")

    @cached_property
    def jurisdictions(self) -> DataFrame:
        return self.table("jurisdictions")

    @cached_property
    def layout_fields(self) -> DataFrame:
        return self.table("layout_fields")
