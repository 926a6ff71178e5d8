"""Session construction and the shared folder jobs write to.

Jobs that persist tables, stream checkpoints or models write under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage that
survives executor loss). Only a local-mode session with no such setting
gets a fresh private folder, which is what tests and single-machine runs
use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "adlens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; the session zone is pinned to UTC because all timestamps in
    the tables are UTC instants; streaming state lives in RocksDB, so it
    is bounded by disk rather than executor heap; checkpoint files of
    intermediate results are removed by Spark once no longer referenced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session and registers it for
    ``DataFrame.checkpoint``. When it is unset and the session runs in
    local mode, a new private folder is created and registered once; on a
    cluster an unset value is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of one job.
    Nothing is created here; Spark's writers create what they write."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
