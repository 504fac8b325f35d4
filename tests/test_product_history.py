"""Versions of drinks over several menu exports, against a plain loop over the exports."""

import pytest
from pyspark.sql import functions as F

from roastery.plans import jobs
from roastery.sources import feeds, menu_csv, product_history, product_table


def exports(spark, folder, scratch):
    """Four made-up exports from the lines of one: half of the lines, other calories, all as it was, and nothing valid."""
    lines = feeds.read_table(spark, folder, feeds.MENU_CSV)
    header, data = F.col("line_no") == 1, F.col("line_no") % 2 == 0
    more_fat = F.regexp_replace("line", r",([0-9]+)\.?[0-9]*,([^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*)$", ",77,$2")
    named = [lines.where(header | data), lines.where(header | (F.col("line_no") % 3 == 0)).withColumn("line", more_fat), lines,
             lines.withColumn("line", F.lit("no drink"))]
    for i, part in enumerate(named):
        part.withColumn("file_name", F.lit(f"export_{i}.csv")).write.mode("append").parquet(f"{scratch}/menu_csv.parquet")
    feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).write.parquet(f"{scratch}/menu_products.parquet")
    return scratch


def plain_history(products, lines):
    identity = lambda r: tuple(r[c] for c in product_table.DRINK_IDENTITY)
    values = lambda r: tuple(r[c] for c in product_history.VALUES)
    versions = {identity(r): [[None, None, values(r)]] for r in sorted(products, key=lambda r: r["id"])}
    for export in sorted({r["file_name"] for r in lines}):
        last = {identity(r): values(r) for r in sorted(lines, key=lambda r: r["line_no"]) if r["file_name"] == export}
        for drink, new in last.items():
            known = versions.setdefault(drink, [])
            if known and known[-1][2] == new:
                continue
            if known:
                known[-1][1] = export
            known.append([export, None, new])
    return sorted((repr((*d, v[0], v[1], *v[2])) for d, vs in versions.items() for v in vs))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_over_exports(spark, data_dir, scratch, tables):
    folder = exports(spark, f"{data_dir}/{tables}", scratch)
    products = feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).collect()
    valid = menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV)).where("reason IS NULL")
    got = jobs.menu_history(spark, folder, out_dir=f"{scratch}/out")
    rows = sorted(repr(tuple(r)) for r in got.collect())
    assert rows == plain_history(products, valid.collect())
    assert got.where("valid_from = 'export_1.csv' AND valid_to = 'export_2.csv'").count() > 0

    stored = f"{scratch}/out/menu_history"
    assert product_table.table_versions(spark, stored) == [1, 2, 3, 4, 5]
    assert product_table.read_parquet_table(spark, stored, 1).where("valid_from IS NOT NULL").count() == 0
    # A repeated run has nothing to apply, and the latest export changes nothing when it comes again.
    assert sorted(repr(tuple(r)) for r in jobs.menu_history(spark, folder, out_dir=f"{scratch}/out").collect()) == rows
    assert len(product_table.table_versions(spark, stored)) == 5
    again = product_history.apply_export(product_table.read_parquet_table(spark, stored), valid.where("file_name = 'export_2.csv'"), "export_2.csv")
    assert sorted(repr(tuple(r)) for r in again.drop("as_of").collect()) == rows


def test_current_versions_are_those_of_a_refresh(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    current = jobs.menu_history(spark, folder).where("valid_to IS NULL").select(*menu_csv.MENU_COLUMNS)
    refreshed = jobs.menu_refresh(spark, folder).select(*menu_csv.MENU_COLUMNS)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, refreshed.collect()))
