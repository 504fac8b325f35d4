"""Feed tables: keyed, timestamped records in the envelope
``(topic, key, value, partition, offset, ts)``, stored as Parquet.

A feed is read whole as a batch DataFrame, or as a stream from a folder of
Parquet files. ``land_feed`` lays a feed table out as a folder of files in
offset order, the form a file-stream source consumes batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])
NUTRITION_FEED_SCHEMA = ENVELOPE
RESULT_FEED_SCHEMA = ENVELOPE

DRINK_FEED_SCHEMA = T.StructType(ENVELOPE.fields + [T.StructField("producer", T.StringType())])

GROUP_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# Table names inside a folder of tables.
DRINK_FEED = "drink_feed"
NUTRITION_FEED = "nutrition_feed"
RESULT_FEED = "result_feed"
GROUP_OFFSETS = "group_offsets"
MENU_CSV = "menu_csv"
MENU_PRODUCTS = "menu_products"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_drink_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DRINK_FEED)


def read_nutrition_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NUTRITION_FEED)


def read_result_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESULT_FEED)


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      batch_bytes: int | None = None) -> DataFrame:
    """Read table ``<folder>/<name>.parquet`` as a stream: existing files first, new files as they land.

    A table stored as one file is picked out of its folder with a file-name
    filter; a table stored as a folder of files is streamed directly. With
    ``batch_bytes``, a micro-batch takes files up to that size, and one at least.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType = DRINK_FEED_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of feed Parquet files as a stream (earliest first, then new files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def cut_slices(feed: DataFrame, slices: int = 4) -> DataFrame:
    """``feed`` with ``_slice``: i for the i-th of ``slices`` equal offset ranges of each partition."""
    lo_hi = feed.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    place = F.floor((F.col("offset") - F.col("_lo")) * slices / (F.col("_hi") - F.col("_lo") + 1)).cast("int")
    # One row per partition, however large the feed is; left to its estimated size, the join shuffles a large feed.
    return feed.join(F.broadcast(lo_hi), "partition").withColumn("_slice", F.least(F.lit(slices - 1), place)).drop("_lo", "_hi")


def land_feed(df: DataFrame, path: str, slices: int = 4, mode: str = "errorifexists") -> list[str]:
    """Write a feed as ``slices`` sub-folders of Parquet files, slice i holding
    the i-th offset range of every partition, and return the sub-folder paths
    in order. Streaming the slices one after another replays the feed in
    offset order, batch by batch, as a broker would deliver it. A slice
    without records has no folder.
    """
    cut_slices(df, slices).write.mode(mode).partitionBy("_slice").parquet(path)
    return [f"{path.rstrip('/')}/_slice={i}" for i in range(slices)]
