"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings for large clusters.  Shuffle partitions are set high and AQE merges
# them to the advisory size at run time, so one setting serves every scale;
# streaming de-duplication state lives in RocksDB so it can exceed memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  shuffle_partitions: int | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create (or return) a session with settings suited to these jobs.

    AQE stays on so shuffle partitions are coalesced and skewed partitions
    split at run time; the UI is off because batch jobs do not need it.
    ``cluster=True`` adds CLUSTER_SETTINGS.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if cluster:
        for key, value in CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor sees.  In
    local mode, where it may be unset, the session gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder.

    Jobs write their outputs and streaming checkpoints here when the caller
    gives no explicit path.  The folder is not created; writers create it.
    """
    root = checkpoint_root(spark).rstrip("/")
    return posixpath.join(root, "tarmac", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame once in the shared checkpoint folder and cut its lineage.

    Later actions read the stored rows instead of recomputing the plan, and a
    lost executor does not force earlier stages to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
