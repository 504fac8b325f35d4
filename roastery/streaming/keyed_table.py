"""A stored table of the latest record per key, kept up to date from a stream.

Each micro-batch writes the last record it holds per key to a folder of its
own under ``part=changes``; a batch repeated after a failure replaces that
folder. A deletion is a record with a null value, and it is kept, so an older
record that arrives later cannot revive its key. At times all changes so far
are merged into one folder under ``part=merged``, and a reader takes the
newest merged folder and the changes since. So a batch costs its own size,
and the whole table is rewritten once in many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGE_EVERY = 16
_STORED = "topic string, partition int, key string, value string, offset bigint, ts timestamp, part string, batch_id bigint"


def latest_records(records: DataFrame) -> DataFrame:
    """The record with the largest offset for each topic, partition and key."""
    last = records.groupBy("topic", "partition", "key").agg(F.max_by(F.struct("value", "offset", "ts"), "offset").alias("last"))
    return last.select("topic", "partition", "key", "last.*")


def _latest_stored(spark: SparkSession, path: str) -> DataFrame:
    """The latest record of every key seen so far, deletions included."""
    stored = spark.read.schema(_STORED).parquet(path)
    changes, merged = F.col("part") == "changes", F.col("part") == "merged"
    newest = stored.where(changes).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    # A merged folder is whole once a later batch has written changes.
    base = stored.where(merged & (F.col("batch_id") < newest)).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    return latest_records(stored.where((merged & (F.col("batch_id") == base)) | (changes & (F.col("batch_id") > base))))


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``: one row per topic, partition and key that is not deleted."""
    return _latest_stored(spark, path).where("value IS NOT NULL")


def keyed_table_query(stream: DataFrame, checkpoint: str, path: str, merge_every: int = MERGE_EVERY,
                      trigger: dict | None = None) -> StreamingQuery:
    """Apply the records of ``stream`` to the table at ``path``; those without a key are ignored."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        latest_records(batch).write.mode("overwrite").parquet(f"{path}/part=changes/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            _latest_stored(batch.sparkSession, path).write.mode("overwrite").parquet(f"{path}/part=merged/batch_id={batch_id}")

    return (stream.where("key IS NOT NULL").writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
                  .trigger(**(trigger or {"availableNow": True})).start())
