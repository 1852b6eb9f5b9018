"""Session helpers: building a local session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (coalescing, skew-join splitting)
# and a session time zone that never leaks into naive wall-clock columns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes).  Scan
# splits of 256 MB keep task counts manageable on the lake; shuffles start wide
# (adaptive execution coalesces them to about 128 MB each and splits skewed
# partitions, e.g. the busiest route); streaming aggregates keep their state in
# RocksDB because the cheapest-series state holds every key it has seen.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_conf(spark: SparkSession) -> None:
    """Apply :data:`CLUSTER_CONF` to a running session (settings that can change at run time)."""
    for key, value in CLUSTER_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def local_session(app: str = "farelake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs; clusters bring their own session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    # Python workers import this package from where this process has it.
    paths = [str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH", "")]
    builder = builder.config("spark.executorEnv.PYTHONPATH", os.pathsep.join(filter(None, paths)))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared filesystem.  Only when it is unset
    (local runs and tests) a fresh private folder is created and registered.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
        return configured
    if not context.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-checkpoint-"))
    return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of the checkpoint folder; Spark makes it on the first write."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{os.urandom(6).hex()}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor instead of repeating
    the work before them. The files stay until the folder's owner removes them.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
