"""Session settings and shared storage locations for roastery jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for rendered times, AQE for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion
# from measured sizes) and the RocksDB state store for streaming state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "roastery",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    when neither is set in a local-mode session, as in tests, a fresh private
    folder is created and registered as the checkpoint dir; a cluster session
    without one is refused, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roastery-")
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint writes under the context's checkpoint dir.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back, cutting lineage.

    Used where two passes read the same expensive rows (a block scan reads its
    decoded input once for block totals and once for in-block values): the
    rows are computed once, each pass reads only its columns, and a lost
    executor re-reads the written files instead of decoding the source again.
    The files go when the application ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)
