"""Session settings and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, ANSI arithmetic, and
# adaptive execution for runtime re-planning, skew splitting and coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Shuffle files and broadcasts of finished queries go when the driver collects
    # garbage; a session that runs many jobs must not wait for a full heap.
    "spark.cleaner.periodicGC.interval": "2min",
    # Stream state (seen event ids, cart lines) lives in RocksDB on local
    # disk rather than on the executor heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs and tests.  On a cluster, pass the cluster's own
    master and settings; ``spark.checkpoint.dir`` must name a shared folder."""
    builder = SparkSession.builder.master(master).appName("shoplake")
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.  When none is configured and the
    session runs locally, a fresh local folder is taken; on a cluster a missing
    setting is an error, since only a shared folder survives lost executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint folder for one run's
    intermediate tables, stream checkpoints or exports."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"
