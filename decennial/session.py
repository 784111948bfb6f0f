"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of small shuffles and skew-join splitting) and Arrow batches for
# the one Python step (ZIP expansion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archives are large single values: bound Arrow batches by bytes as well.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    # Checkpoints of intermediate tables are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "decennial",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; used by tests and the command line."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    all executors can reach.  Only when the session names none (a local run
    or a test) a fresh private folder is made and registered as the
    checkpoint folder, so later calls in the same session agree.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    root = named or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "a machine-local folder is not visible to executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="decennial-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate tables that several branches of a plan read
    (so they are not recomputed per branch); the checkpoint files live in the
    shared checkpoint folder and survive the loss of executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
