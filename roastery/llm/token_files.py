"""Count the tokens of each document in flat token files.

Such a file is nothing but ids of fixed width, one document after another, each
ended by a separator id; there is no index. Files are read in blocks, in which
numpy finds the separators. Where a document runs over block ends, its start
comes from the last separator of an earlier block: a running scan over one row
per block.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.staging import staged


def _read(path: str, start: int, size: int) -> bytes:
    # Hadoop writes file:/a where the URI standard has file:///a.
    store, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(name) as f:
        return f.read_at(size, start)


def count_document_tokens(spark: SparkSession, path: str, separator: int, id_type: str = "<u4",
                          block_ids: int = 1 << 22) -> DataFrame:
    """One row for each document of the token files under ``path``.

    Returns ``file``, ``document`` (from 0 in its file), ``start`` (ids before
    it), ``n_tokens`` (without the separator) and ``ended``: false for ids after
    the last separator, which count as a document if there are any. Two
    separators in a row hold an empty document. Bytes at a file's end that are
    no whole id are left out. ``id_type`` is a numpy type; a block has ``block_ids`` ids.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("n_ids"))  # contents aren't read here
    blocks = files.where("n_ids > 0").select("file", "n_ids", F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_ids))).alias("at"))

    def separators(batches):
        for batch in batches:
            for file, n_ids, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(_read(file, at * width, min(block_ids, n_ids - at) * width), id_type)
                ends = np.flatnonzero(ids == separator) + at
                n = len(ends)
                # The first document of a block may have begun before it.
                starts = pa.array(np.concatenate([[0], ends[:-1] + 1])[:n], pa.int64(), mask=np.arange(n) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * n, pa.string()), pa.array(np.full(n, at, np.int64)), pa.array(np.arange(n)), starts, pa.array(ends, pa.int64())],
                    names=["file", "at", "nth", "start", "end"])

    found = staged(blocks.repartition(F.col("file"), F.col("at")).mapInArrow(
        separators, "file string, at long, nth long, start long, end long"), "separators")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    per_block = found.groupBy("file", "at").agg(F.count("*").alias("n"), F.max("end").alias("last"))
    carried = per_block.select("file", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
                               (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("carried_start"))
    start = F.coalesce("start", "carried_start")
    ended = found.join(carried, ["file", "at"]).select(
        "file", (F.col("documents_before") + F.col("nth")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"))
    totals = per_block.groupBy("file").agg(F.sum("n").alias("document"), (F.max("last") + 1).alias("start"))
    rest = files.join(totals, "file", "left").select(
        "file", F.coalesce("document", F.lit(0)).alias("document"), F.coalesce("start", F.lit(0)).alias("start"),
        (F.col("n_ids") - F.coalesce("start", F.lit(0))).alias("n_tokens"), F.lit(False).alias("ended")).where("n_tokens > 0")
    return ended.unionByName(rest)
