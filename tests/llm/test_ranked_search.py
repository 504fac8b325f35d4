"""Ranked search against SQL and against plain sums."""

import duckdb
import numpy as np
import pytest

from roastery.llm import ranked_search, treap
from roastery.llm.ranked_search import RANKING_SQL, benchmark_matches, rank_documents
from roastery.llm.treap import ImpactGrid


@pytest.mark.parametrize("opened", [1, 3, 256])
def test_grid_finds_the_greatest_sums(monkeypatch, opened):
    monkeypatch.setattr(treap, "OPENED", opened)
    rng = np.random.default_rng(opened)
    for rows, columns in ((1, 1), (3, 40), (50, 7), (20, 300)):
        grid = np.where(rng.random((rows, columns)) < 0.3, rng.integers(1, 6, (rows, columns)), 0)
        r, c = np.nonzero(grid)
        index = ImpactGrid(r, c, grid[r, c], rows, columns)
        for k in (1, 5, 1000):
            own = rng.choice(rows, min(rows, 6), replace=False)
            weights = rng.integers(0, 4, len(own))
            sums = weights @ grid[own]
            order = [int(x) for x in np.lexsort((np.arange(columns), -sums)) if sums[x] > 0][:k]
            found, scores = index.top(own, weights, k)
            assert found.tolist() == order and scores.tolist() == sums[order].tolist()


def ranked(docs, items):
    con = duckdb.connect()
    con.register("d", docs.select("doc_id", "text").toArrow())
    con.register("b", items.select("item_id", "text").toArrow())
    con.execute("CREATE VIEW documents AS SELECT * FROM d; CREATE VIEW benchmark AS SELECT * FROM b")
    return sorted(con.execute(RANKING_SQL).fetchall())


@pytest.mark.parametrize("cells", [1 << 20, 500])
def test_equals_sql(spark, data_dir, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "GRID_CELLS", cells)
    folder = f"{data_dir}/sf0.01"
    found = sorted(map(tuple, benchmark_matches(spark, folder).collect()))
    assert found == ranked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def test_odd_rows(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 40)
    items = spark.createDataFrame([(1, "The FOX, the dog"), (2, None), (3, ""), (4, "déjà VU"), (5, "nowhere"), (6, "a1b a b c"), (None, "fox"), (7, "fox again " * 30)], "item_id long, text string")
    once = odd_docs.dropDuplicates(["doc_id"])
    found = sorted(map(tuple, rank_documents(once, items).collect()))
    assert found == ranked(once, items.where("item_id IS NOT NULL"))
    assert {r[0] for r in found} == {1, 4, 6, 7}
    twice = [r["doc_id"] for r in rank_documents(odd_docs, items.where("item_id = 1")).orderBy("rank").collect()]
    assert twice.count(0) == 2
    assert rank_documents(odd_docs.limit(0), items).collect() == [] == rank_documents(odd_docs, items.limit(0)).collect()
