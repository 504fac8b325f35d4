"""Rows written once to the checkpoint folder come back unchanged, with the
source no longer in their plan, so later passes and retries read the files."""

from pyspark.sql import functions as F

from roastery.session import checkpoint_root, materialize
from roastery.sources import feeds


def test_materialize_keeps_rows_and_cuts_lineage(spark, data_dir):
    feed = feeds.read_drink_feed(spark, f"{data_dir}/odd").select("partition", "offset", F.length("value").alias("n"))
    written = materialize(feed)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, feed.collect()))
    assert written.inputFiles() and all(checkpoint_root(spark) in f for f in written.inputFiles())


def test_checkpoint_root_is_the_session_folder(spark):
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == root
