"""Feed and table sinks.

Feeds are Parquet folders partitioned by ``topic``: appending a DataFrame
with a ``topic`` column adds each record to its feed in one write. Batch
writes of update-mode streaming results go to ``batch_id=<n>`` sub-folders in
overwrite mode, so replaying a micro-batch after a failure rewrites the same
folder instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window


def append_to_feeds(records: DataFrame, feeds_path: str) -> None:
    """Append records (with a ``topic`` column) to their feeds under ``feeds_path``."""
    records.write.mode("append").partitionBy("topic").parquet(feeds_path)


def read_feeds(spark: SparkSession, feeds_path: str, schema: StructType, topics: list[str] | None = None) -> DataFrame:
    """Records of the feeds under ``feeds_path`` with the columns of ``schema``; none if nothing was appended yet."""
    df = spark.read.schema(schema).parquet(feeds_path)
    return df.where(F.col("topic").isin(topics)) if topics else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` in one overwrite."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def idempotent_batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder, replay-safe."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, key_cols: list[str]) -> DataFrame:
    """From batch-folder output, the row of the latest batch for each key: the
    final value of an update-mode aggregate."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*key_cols).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
