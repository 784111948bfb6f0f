"""Notes on the rows of a stored table, read where the rows are.

A decision about a text (drop it, cut these words) takes a few bytes, the text
itself many.  So texts stay in place: notes are written in one small folder for
every part of the numbered table, and the tasks that read a part read its notes
as well.  No join moves the texts, whatever the size of the table.

The folders lie below the shared checkpoint folder, which Python workers reach
through ``pyarrow.fs`` (local or mounted paths, HDFS, S3, GCS).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decennial.llm.common import new_folder

# ``monotonically_increasing_id`` holds the number of the written part above these bits.
ROW_BITS = 33


class Notes:
    """Notes as a stored table, to be looked up by row number inside of tasks."""

    def __init__(self, path: str, schema: pa.Schema):
        self.path, self.schema = path, schema
        self.part, self.table = None, None

    def _of_part(self, part: int) -> pa.Table:
        if part != self.part:
            files, root = fs.FileSystem.from_uri(f"{self.path}/part={part}".replace("s3a://", "s3://"))
            found = [f.path for f in files.get_file_info(fs.FileSelector(root, allow_not_found=True))
                     if f.is_file and f.base_name.endswith(".parquet")]
            tables = [pq.ParquetFile(files.open_input_file(f)).read() for f in found]
            table = pa.concat_tables(tables) if tables else self.schema.empty_table()
            self.part, self.table = part, table.sort_by("row") if len(found) > 1 else table
        return self.table

    def find(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """For every row number the first and the end of its notes in the returned table."""
        parts = [self._of_part(int(part)) for part in np.unique(rows >> ROW_BITS)]
        table = pa.concat_tables(parts) if parts else self.schema.empty_table()
        known = table.column("row").to_numpy()
        return np.searchsorted(known, rows), np.searchsorted(known, rows, "right"), table


def write_notes(notes: DataFrame, row: str, name: str) -> Notes:
    """Store ``notes``: column ``row`` has row numbers of a table made by
    ``with_row_ids``, the other columns are kept.  A row may have many notes."""
    path = new_folder(notes.sparkSession, name)
    named = notes.withColumnRenamed(row, "row").withColumn("part", F.shiftright("row", ROW_BITS))
    named.repartition("part").sortWithinPartitions("part", "row").write.partitionBy("part").parquet(path)
    empty = notes.withColumnRenamed(row, "row").limit(0).toArrow()
    return Notes(path, empty.schema)


def has_note(row: str, notes: Notes) -> Column:
    """Whether a row has a note.  Only the row numbers go to Python, not the rest of the rows."""
    @F.pandas_udf("boolean")
    def noted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            first, end, _ = notes.find(rows.to_numpy())
            yield pd.Series(first < end)

    return noted(row)
