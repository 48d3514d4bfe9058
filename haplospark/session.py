"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local-mode session without it gets a private fallback folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "haplospark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    AQE coalesces the small shuffles of per-level histogram jobs and splits
    skewed partitions of the large call joins at run time.  Staged tables are
    reliable checkpoints; Spark removes their files once the staged
    DataFrames are garbage-collected, so a long session does not pile them up.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs "
                "that checkpoint or stage intermediate tables")
        configured = tempfile.mkdtemp(prefix="haplospark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/haplospark-{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint in the shared folder and read it back.

    Later jobs read the staged rows instead of re-running the plan that made
    them, and a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest side, in rows, that a join may broadcast after counting it.  The
# sides passed here are narrow (ids, positions, small flags), so this bound
# keeps every broadcast under a few tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Count ``df`` only when it is cheap to (staged or small); above the bound
    the join falls back to a shuffle join on its keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
