"""Session settings and the shared folder jobs write to.

Tables, exports, models and streaming checkpoints live under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach.
On a cluster the setting is required; only a local-mode session without it
gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
# Shuffles start fine-grained and adaptive execution merges them towards the
# advisory size, so one setting serves a small test table and 100 TB alike;
# oversized join partitions are split; scans read 512 MB splits.  Shuffled rows are text for
# the most part, which zstd makes about half as large as Spark's default codec does.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.io.compression.codec": "zstd",
    # Streams keep the ids that they counted; this store holds them on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "ledgerlane", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, or the context's checkpoint dir."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a folder of its own; a cluster may not.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlane-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tables, exports and stream checkpoints are kept below it"
        )
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "ledgerlane", *parts])
