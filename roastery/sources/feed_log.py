"""Feeds that jobs publish to: stored records numbered by topic and partition.

A feed log is a folder with the records of each batch under ``records`` and,
under ``positions``, the next free offset of every partition after that batch.
Offsets follow those of the batch before without gaps. A batch that is repeated
finds its records there and adds nothing, so other jobs can read the log as
they read any feed, also while it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators.scan import running
from roastery.sources.feeds import ENVELOPE

POSITIONS = "topic string, partition int, next_offset bigint"
# Records of one partition that are numbered in one task, by the range of their order column.
ORDER_BLOCK = 1 << 20


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended with success."""
    store, marker = _folder(spark, f"{path}/_SUCCESS")
    return store.exists(marker)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless there is one."""
    store, folder = _folder(spark, path)
    store.mkdirs(folder)


def ensure_log(spark: SparkSession, path: str) -> None:
    """Make an empty log at ``path`` unless there is one, so that streams can start on it."""
    ensure_folder(spark, f"{path}/records")


def partition_of(key: Column, partitions: int) -> Column:
    """The partition of a key: equal keys share one, records without a key go to partition 0."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def next_offsets(records: DataFrame) -> DataFrame:
    """The first offset behind the records of each topic and partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def number_records(records: DataFrame, positions: DataFrame, order: str) -> DataFrame:
    """``records`` with ``offset``: from their partition's place in ``positions`` on, without gaps, ascending with ``order``.

    Where ``order`` is equal, key and value decide, so that a repeated run gives the same numbers.
    """
    placed = running(records, ["topic", "partition"], F.floor(F.col(order) / ORDER_BLOCK), [order, "key", "value"],
                     {"_place": ("sum", F.lit(1).cast("bigint"))})
    return placed.join(positions, ["topic", "partition"], "left") \
        .withColumn("offset", F.coalesce("next_offset", F.lit(0)) + F.col("_place") - 1).drop("_place", "next_offset")


def append_batch(records: DataFrame, path: str, batch_id: int, order: str, start: DataFrame | None = None) -> None:
    """Add ``records`` (topic, partition, key, value, ts, ``order``, any further columns) to the log at ``path``.

    ``start`` gives the positions before the first batch; by default offsets begin at 0.
    """
    spark = records.sparkSession
    target, positions = f"{path}/records/batch_id={batch_id}", f"{path}/positions/batch_id={batch_id}"
    if is_written(spark, positions):
        return
    if batch_id:
        before = spark.read.schema(POSITIONS).parquet(f"{path}/positions/batch_id={batch_id - 1}")
    else:
        before = start if start is not None else spark.createDataFrame([], POSITIONS)
    if not is_written(spark, target):
        number_records(records, before, order).write.mode("overwrite").parquet(target)
    written = next_offsets(spark.read.schema(ENVELOPE).parquet(target))
    before.unionByName(written).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")) \
        .write.mode("overwrite").parquet(positions)


def next_batch(spark: SparkSession, path: str) -> int:
    """The number of the first batch that the log at ``path`` doesn't hold in full."""
    batch_id = 0
    while is_written(spark, f"{path}/positions/batch_id={batch_id}"):
        batch_id += 1
    return batch_id


def read_log(spark: SparkSession, path: str, schema=ENVELOPE) -> DataFrame:
    """All records published to the log so far."""
    return spark.read.schema(schema).parquet(f"{path}/records").select(*schema.names)


def stream_log(spark: SparkSession, path: str, schema=ENVELOPE) -> DataFrame:
    """The log as a stream: what is there first, then each batch as it is added."""
    return spark.readStream.schema(schema).parquet(f"{path}/records").select(*schema.names)
