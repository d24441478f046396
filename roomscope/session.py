"""Session construction and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "roomscope", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Session with adaptive execution, UTC time and no web UI.

    On a cluster leave ``master`` unset and let the submit settings decide.
    ``rocksdb_state`` keeps streaming state (first deliveries, distinct
    listings, daily aggregates) in RocksDB on local disk rather than on the
    JVM heap, which suits state that grows with the number of distinct keys.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session
    without it is an error, since a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = sc.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="roomscope-work-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark) + "/checkpoints")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/roomscope/{purpose}/{uuid.uuid4().hex}"
