"""The history of every drink over successive menu exports.

A history row is one version of a drink: its values, the export that brought them
(null: the product table) and the export that replaced them (null: they are current).
``as_of`` names the export that the whole history stands at, so a job that was
interrupted knows where to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.sources.menu_csv import MENU_COLUMNS
from roastery.sources.product_table import DRINK_IDENTITY

VALUES = [c for c in MENU_COLUMNS if c not in DRINK_IDENTITY]
HISTORY_COLUMNS = [*DRINK_IDENTITY, "valid_from", "valid_to", *VALUES]


def start_history(products: DataFrame) -> DataFrame:
    """The history before any export: each drink as its row with the largest id has it."""
    last = products.groupBy(*DRINK_IDENTITY).agg(F.max_by(F.struct(*VALUES), "id").alias("last"))
    unknown = F.lit(None).cast("string")
    return last.select(*DRINK_IDENTITY, unknown.alias("valid_from"), unknown.alias("valid_to"), "last.*", unknown.alias("as_of"))


def apply_export(history: DataFrame, lines: DataFrame, export: str) -> DataFrame:
    """The history after ``export``, whose valid ``lines`` have ``MENU_COLUMNS`` and line_no.

    A drink's last line counts. Where it differs from the current version, that one ends and a
    new one begins; drinks without a line stay as they are. So an export that is applied twice
    in a row changes nothing. One aggregate over current versions and lines finds all changes.
    """
    current = history.where("valid_to IS NULL").select(*DRINK_IDENTITY, F.struct("valid_from", F.struct(*VALUES).alias("values")).alias("old"))
    exported = lines.select(*DRINK_IDENTITY, F.struct(*VALUES).alias("line"), "line_no")
    drinks = current.unionByName(exported, allowMissingColumns=True).groupBy(*DRINK_IDENTITY).agg(
        F.first("old", ignorenulls=True).alias("old"), F.max_by("line", "line_no").alias("new"))

    def version(valid_from, valid_to, values):
        return F.struct(valid_from.cast("string").alias("valid_from"), valid_to.cast("string").alias("valid_to"), values.alias("values"))

    old, new, name, none = F.col("old"), F.col("new"), F.lit(export), F.lit(None)
    versions = (F.when(old.isNull(), F.array(version(name, none, new)))
                 .when(new.isNull() | new.eqNullSafe(old["values"]), F.array(version(old["valid_from"], none, old["values"])))
                 .otherwise(F.array(version(old["valid_from"], name, old["values"]), version(name, none, new))))
    changed = drinks.select(*DRINK_IDENTITY, F.inline(versions)).select(*DRINK_IDENTITY, "valid_from", "valid_to", "values.*")
    return history.where("valid_to IS NOT NULL").select(*HISTORY_COLUMNS).unionByName(changed).withColumn("as_of", name)
