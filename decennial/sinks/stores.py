"""Resumable stores on plain Parquet folders.

``FileStore`` loads delivered files at most once.  Every run writes its rows
into a new batch folder and only then writes the batch's file log as a
single file.  A batch counts once its log file exists, so a run stopped at
any point leaves either a complete batch or an ignored, uncommitted one, and
the next run loads the files that are not yet logged.

``KeyedTable`` keeps one row per key.  A merge writes a new version (the old
rows whose key is not updated, plus the updates) and commits it with a
single-file version record that also holds the merge's high-water mark, so
a restarted job continues after the last merged load.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decennial.session import materialize
from decennial.sinks.writers import replace_partitions


def _read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class FileStore:
    """A partitioned table filled file by file, each file loaded once."""

    def __init__(self, spark: SparkSession, path: str, file_key: str = "source_path"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_key = file_key
        self.schema: StructType | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    def loaded_files(self) -> DataFrame | None:
        """(file key, loaded_at, batch) of every committed file, or None."""
        return _read_parquet_or_none(self.spark, self._log_path)

    def load(self, rows: DataFrame, files: DataFrame, partition_by: Sequence[str] = (),
             widen: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Append ``rows`` of the files in ``files`` that are not loaded yet.

        ``files`` has the file key and ``loaded_at`` of the copy to take;
        ``rows`` carries the same two columns.  ``widen`` makes the stored rows
        of the chosen ones; they are sorted by partition before, while they
        are narrow.  Returns the number of newly committed files.
        """
        key = self.file_key
        self.schema = (widen(rows) if widen else rows).schema
        done = self.loaded_files()
        new_files = files.select(key, "loaded_at")
        if done is not None:
            new_files = new_files.join(done.select(key), key, "left_anti")
        batch = "b" + uuid.uuid4().hex
        # Fix this batch's file list first, so its data and its log agree.
        staged = f"{self.path}/staging/batch={batch}"
        new_files.write.mode("errorifexists").parquet(staged)
        chosen = self.spark.read.parquet(staged)
        n = chosen.count()
        if n == 0:
            return 0
        data = rows.join(chosen.select(key, "loaded_at"), [key, "loaded_at"], "left_semi")
        if widen:
            data = widen(data.sortWithinPartitions(*partition_by))
        writer = data.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._data_path}/batch={batch}")
        chosen.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append") \
            .parquet(self._log_path)
        return n

    def table(self) -> DataFrame:
        """Rows of committed batches only (``batch`` column dropped); an empty
        table as long as no file had any rows to load."""
        done = self.loaded_files()
        if done is None:
            return self.spark.createDataFrame([], self.schema or StructType())
        data = self.spark.read.parquet(self._data_path)
        # One name per load run: a filter on them leaves out the folders of other batches.
        committed = [row.batch for row in done.select("batch").distinct().collect()]
        return data.where(F.col("batch").isin(committed)).drop("batch")


class RebuiltTable:
    """One part of a partitioned table (a year, say), rebuilt as a whole when
    files have come in that its log doesn't hold.

    The rows are replaced before the files are logged, so a run stopped in
    between is made good by the next one.
    """

    def __init__(self, spark: SparkSession, path: str, part: str, value):
        self.spark, self.part = spark, part
        self.log_path = f"{path.rstrip('/')}/log/{part}={value}"
        self.data_path = f"{path.rstrip('/')}/data/{part}={value}"
        self.value = value

    def new_files(self, files: DataFrame) -> DataFrame | None:
        """Those of ``files`` (any columns) that are not logged, or None."""
        done = _read_parquet_or_none(self.spark, self.log_path)
        new = files.distinct() if done is None else files.distinct().join(done, files.columns, "left_anti")
        new = materialize(new)
        return None if done is not None and new.isEmpty() else new

    def replace(self, rows: DataFrame, files: DataFrame) -> None:
        rows.drop(self.part).write.mode("overwrite").parquet(self.data_path)
        files.write.mode("append").parquet(self.log_path)

    def rows(self) -> DataFrame:
        """The stored rows, in a copy that a later run doesn't replace."""
        return materialize(self.spark.read.parquet(self.data_path).withColumn(self.part, F.lit(self.value)))


class KeyedTable:
    """A table with one row per key, updated by merges.

    With ``partition_by`` the table is stored partitioned and a merge
    rewrites only the partitions its updates touch (dynamic partition
    overwrite of the merged rows).  Merging the same updates twice gives the
    same table, so a merge interrupted midway is completed by running it
    again; the high-water mark is recorded only after the data is written.
    Without ``partition_by`` every merge writes a new full version.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str],
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.partition_by = list(partition_by)

    def _versions(self) -> DataFrame | None:
        return _read_parquet_or_none(self.spark, f"{self.path}/versions")

    def _current(self):
        versions = self._versions()
        if versions is None:
            return None
        return versions.orderBy(F.col("version").desc()).first()

    def high_water_mark(self):
        """The load time up to which updates have been merged, or None."""
        current = self._current()
        return None if current is None else current["mark"]

    def table(self) -> DataFrame | None:
        current = self._current()
        if current is None:
            return None
        if self.partition_by:
            return self.spark.read.parquet(f"{self.path}/data")
        return self.spark.read.parquet(f"{self.path}/data/version={current['version']}")

    def merge(self, updates: DataFrame, mark) -> DataFrame:
        """Replace rows with the same key, insert the rest; record ``mark``."""
        current = self._current()
        version = 1 if current is None else current["version"] + 1
        if self.partition_by:
            self._merge_partitions(updates)
        else:
            old = self.table()
            merged = updates if old is None else \
                old.join(updates.select(*self.key), self.key, "left_anti").unionByName(updates)
            merged.write.mode("errorifexists").parquet(f"{self.path}/data/version={version}")
        record = self.spark.createDataFrame([(version, mark)], "version int, mark timestamp")
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return self.table()

    def _merge_partitions(self, updates: DataFrame) -> None:
        data = f"{self.path}/data"
        old = _read_parquet_or_none(self.spark, data)
        if old is None:
            merged = updates
        else:
            touched = updates.select(*self.partition_by).distinct()
            old = old.join(touched, self.partition_by, "left_semi").select(*updates.columns)
            merged = old.join(updates.select(*self.key), self.key, "left_anti").unionByName(updates)
            # The merged rows are read from the folder being rewritten: compute
            # them once into the checkpoint folder before overwriting.
            merged = materialize(merged)
        replace_partitions(merged, data, self.partition_by)
