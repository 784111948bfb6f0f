"""Writers: named result sets, partitioned tables and quarantine tables.

All writes go below the session's working root (``spark.checkpoint.dir`` on
a cluster), which every executor can reach.  Writing a result and reading it
back also cuts the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from decennial.session import materialize, work_root


def result_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or work_root(spark)).rstrip('/')}/results/{name}"


def publish(df: DataFrame, name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the named result set, replacing the previous copy.

    The rows are computed once into the checkpoint folder, written from
    there, and returned; the returned rows do not depend on the published
    folder, which a later publish of the same name replaces.  Row order is
    kept.
    """
    out = materialize(df)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(result_path(out.sparkSession, name, root))
    return out


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``; partitions present in
    ``df`` replace the stored ones, all others stay (dynamic overwrite)."""
    # Rebalancing by the partition values gives few files per partition, and
    # adaptive execution splits a large partition over several tasks.
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def quarantine(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write rows to the named quarantine table (replacing it) and return them.

    As with :func:`publish`, the rows are computed once and returned from the
    checkpoint folder rather than from the table a later run replaces.
    """
    out = materialize(df)
    spark = out.sparkSession
    out.write.mode("overwrite").parquet(f"{(root or work_root(spark)).rstrip('/')}/quarantine/{name}")
    return out
