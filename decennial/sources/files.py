"""Raw delivery files: line files, fixed-width and delimited records, CSV.

For deliveries that arrive as files rather than tables.  Line files are read
with the ``binaryFile`` source so that bytes are decoded with the right
charset (Spark's text reader assumes UTF-8) and every line keeps its number
within its file; all splitting and decoding is done by native functions.
A file is one value, so each file is read by one task (files up to 2 GB);
many files spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line ends at LF; carriage returns right before it belong to the ending,
# so LF, CR LF and doubled CR CR LF endings all give the same lines.
LINE_END = r"\r*\n"


def read_line_files(spark: SparkSession, paths: str | Sequence[str], encoding: str = "ISO-8859-1",
                    name_glob: str | None = None) -> DataFrame:
    """(path, line_no, line) for every line of every file; blank-line safe.

    Text after the last line ending is a last line; a final ending adds no
    empty line.  ``name_glob`` restricts the file names (e.g. ``*geo*.pl``).
    """
    reader = spark.read.format("binaryFile")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    parts = files.select("path", F.split(F.decode("content", encoding), LINE_END, -1).alias("_p"))
    lines = parts.select("path", F.size("_p").alias("_n"), F.posexplode("_p").alias("_i", "line"))
    last_empty = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~last_empty).select("path", (F.col("_i") + 1).alias("line_no"), "line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove empty spacer lines (and the blank last record of converted files)."""
    return lines.where(F.length("line") > 0)


def fixed_width(lines: DataFrame, layout: Sequence[tuple[str, int, int]], trim: bool = False,
                keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Cut each line into ``(name, start, width)`` fields (1-based starts).

    Padding is kept unless ``trim``; fields past the end of a short line are
    empty strings.
    """
    cols = []
    for name, start, width in layout:
        field = F.substring("line", start, width)
        cols.append((F.trim(field) if trim else field).alias(name))
    return lines.select(*keep, *cols)


def delimited(lines: DataFrame, names: Sequence[str], sep: str = ",",
              keep: Sequence[str] = ("path", "line_no"), tolerant: bool = True) -> DataFrame:
    """Split each line on every ``sep`` (no quoting) into columns ``names``.

    With ``tolerant``: blank lines are skipped, lines with more fields than
    ``names`` are dropped, and shorter lines are padded with nulls.  Without
    it, only lines with exactly ``len(names)`` fields are kept.
    """
    parts = lines.select(*keep, F.split("line", re.escape(sep), -1).alias("_f"))
    n = len(names)
    if tolerant:
        parts = parts.where((F.size("_f") <= n) & ~((F.size("_f") == 1) & (F.get("_f", 0) == "")))
    else:
        parts = parts.where(F.size("_f") == n)
    return parts.select(*keep, *[F.get("_f", i).alias(name) for i, name in enumerate(names)])


def read_headered_csv(spark: SparkSession, paths: str | Sequence[str], schema=None,
                      encoding: str = "UTF-8") -> DataFrame:
    """Headered CSV files; the schema is inferred when none is given."""
    reader = spark.read.option("header", True).option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows as headered CSV files to a folder, creating it when absent."""
    df.write.mode("append").option("header", True).csv(path)


def write_partitioned_csv(df: DataFrame, path: str, partition_by: str = "state") -> None:
    """One headered CSV folder per value of ``partition_by``; padding is kept."""
    (df.write.mode("append").partitionBy(partition_by).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_summary_csvs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """State summary panel from headered CSV files with display labels.

    Accepts the 14-column layout and the 15-column one with ``Division``
    after ``Region``; the level may be written ``040`` or ``40``.  Each path
    (a file or a folder of one layout) is read with its own header and the
    parts are stacked by column name, so layouts can be mixed; a missing
    ``Division`` is null.
    """
    from decennial import layouts as L

    names = dict(zip(L.SUMMARY_DISPLAY_LABELS, L.SUMMARY_COLUMNS))
    names["Division"] = "division"
    types = {"state": "string", "summary_level": "int", "region": "int", "division": "int",
             "year": "int"}
    cols = [*L.SUMMARY_COLUMNS, "division"]
    panel = None
    for path in ([paths] if isinstance(paths, str) else list(paths)):
        raw = spark.read.option("header", True).csv(path)
        part = raw.select(*[F.trim(F.col(f"`{c}`")).alias(names.get(c.strip(), c))
                            for c in raw.columns])
        if "division" not in part.columns:
            part = part.withColumn("division", F.lit(None).cast("string"))
        part = part.select(*[F.col(c) if c == "state" else F.col(c).try_cast(types.get(c, "bigint"))
                             .alias(c) for c in cols])
        panel = part if panel is None else panel.unionByName(part)
    return panel
