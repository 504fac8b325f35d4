"""The relational product table: load, replace, truncate-and-reload, publish.

The table lives either in a database reached over JDBC or as a Parquet
folder. There each write makes a new version beside the old ones, and the newest
version whose write has ended is the table: readers never see a partial one,
and a write that fails half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators.scan import running
from roastery.session import materialize
from roastery.sources.menu_csv import MENU_COLUMNS, number_rows

PRODUCT_COLUMNS = ["id"] + MENU_COLUMNS
DRINK_IDENTITY = ["product_name", "size", "milk", "whip"]

# Column types for a database table created by a load.
JDBC_COLUMN_TYPES = ("product_name VARCHAR(2000), size VARCHAR(50)")


def table_versions(spark: SparkSession, path: str, whole: bool = True) -> list[int]:
    """Numbers of the versions of the table at ``path``, oldest first; with ``whole``, only those whose write has ended."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*" + "/_SUCCESS" * whole)
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    names = [str(f.getPath()).removesuffix("/_SUCCESS") for f in found or []]
    return sorted(int(n.rsplit("=", 1)[1]) for n in names)


def read_parquet_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path``, or an earlier version of it. A folder without versions is read as it is."""
    if version is None:
        version = max(table_versions(spark, path), default=None)
    return spark.read.parquet(path if version is None else f"{path}/version={version}")


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``; earlier versions stay readable."""
    last = max(table_versions(df.sparkSession, path, whole=False), default=0)
    df.write.parquet(f"{path}/version={last + 1}")


def truncate_and_load(rows: DataFrame, path: str) -> None:
    """Replace the rows of the table at ``path``, which keeps its column names, order and types.

    Rows that lack a column, have a further one or another type are refused
    with a ``ValueError`` before the table is touched. Without a table at
    ``path``, one is created.
    """
    try:
        table = read_parquet_table(rows.sparkSession, path).schema
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = rows.schema
    want, have = ({f.name: f.dataType for f in s} for s in (table, rows.schema))
    if want != have:
        raise ValueError(f"rows with columns {have} do not fit the table at {path} with columns {want}")
    write_parquet_table(rows.select(*table.names), path)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     truncate: bool = False, batch_size: int = 10_000) -> None:
    """Replace a database table. ``truncate`` empties it and keeps its schema
    (and identity definitions) instead of dropping and re-creating it."""
    w = (df.write.mode("overwrite").option("batchsize", str(batch_size))
           .option("truncate", "true" if truncate else "false"))
    if not truncate:
        w = w.option("createTableColumnTypes", JDBC_COLUMN_TYPES)
    w.jdbc(url, table, properties=properties or {})


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    num_partitions: int = 8) -> DataFrame:
    """Full scan of the table, split into ``num_partitions`` ranges of ``id``."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                             properties=properties or {}).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=properties or {})


def renumber(rows: DataFrame, order_col: str = "id", block: int = 1 << 20) -> DataFrame:
    """Restart serial ids at 1, in ascending order of ``order_col``.

    Blocks are id ranges; sparse ids can leave many small blocks, so their
    totals are scanned one level up in groups of blocks before the last,
    ordered window.
    """
    scanned = running(rows.withColumnRenamed(order_col, "_old_id"), [], F.floor(F.col("_old_id") / block),
                      [F.col("_old_id")], {"id": ("sum", F.lit(1).cast("bigint"))}, levels=1)
    return scanned.select(*PRODUCT_COLUMNS)


def reload_rows(products: DataFrame) -> DataFrame:
    """Rows for a truncate-and-reload: data columns unchanged, ids restarted at 1."""
    return renumber(products.select(*PRODUCT_COLUMNS))


def merge_products(products: DataFrame, export: DataFrame) -> DataFrame:
    """The product table after a new menu export, one row per drink.

    ``export`` holds valid menu lines (``MENU_COLUMNS``, file_name, line_no).
    A drink is known by name, size, milk and whip; its other values come from
    its last line in the export or, if it has none, from its table row with
    the largest id. Drinks of the table keep that id; new ones are numbered
    above all ids of the table, in the order of their last lines. One
    aggregate over both inputs finds all of it, so nothing is joined.
    """
    values = [c for c in MENU_COLUMNS if c not in DRINK_IDENTITY]
    both = products.select(*PRODUCT_COLUMNS).unionByName(export.select(*MENU_COLUMNS, "file_name", "line_no"), allowMissingColumns=True)
    # Any line of the export beats any table row.
    age = F.struct(F.col("line_no").isNotNull(), "file_name", "line_no", "id")
    merged = materialize(both.groupBy(*DRINK_IDENTITY).agg(
        F.max("id").alias("id"), F.max_by(F.struct(*values, "file_name", "line_no"), age).alias("last"))
        .select("id", *DRINK_IDENTITY, "last.*"))
    top = merged.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = number_rows(merged.where("id IS NULL").drop("id")).withColumn("id", F.col("id") + top)
    return merged.where("id IS NOT NULL").select(*PRODUCT_COLUMNS).unionByName(new.select(*PRODUCT_COLUMNS))


def drink_projection(products: DataFrame) -> DataFrame:
    """The six drink fields; unknown integers become 0, so unknown milk counts as no milk."""
    return products.select("id", "product_name", "size",
                           *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                             for c in ("milk", "whip", "serv_size_m_l", "calories")])
