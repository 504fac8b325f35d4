"""Write intermediate rows once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roastery.session import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost. The folder is new for each call.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
