"""Spellings of product names and the name that stands for each."""

import unicodedata
from collections import Counter

import pytest

from roastery.operators.product_names import name_catalog, shared_form
from roastery.plans import jobs
from roastery.sources import feeds


def test_spellings_of_one_product():
    same = [("Caffè Latte", "CAFFÈ LATTE"), ("Weiß", "WEISS"), (" Chai 　Tea\t", "chai tea"), (" ", ""), ("Σίσυφος", "ΣΊΣΥΦΟΣ")]
    other = [("Caffè", "Caffe"), ("Chai-Tea", "Chai Tea"), ("Tea Chai", "Chai Tea"), ("a​b", "ab"), ("a\x1fb", "a b"), ("Ａ", "A")]
    assert all(shared_form(a) == shared_form(b) for a, b in same)
    assert all(shared_form(a) != shared_form(b) for a, b in other)


def test_most_frequent_spelling_then_first(spark):
    column = lambda *names: spark.createDataFrame([(n,) for n in names], "name string")
    got = name_catalog(column("Mocha", "mocha", None, "", "Z"), column("mocha", "MOCHA ", "z"), column()).collect()
    assert sorted(map(tuple, got)) == [("", "", 1), ("MOCHA ", "mocha", 1), ("Mocha", "mocha", 1), ("Z", "Z", 1), ("mocha", "mocha", 2), ("z", "Z", 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalog_of_all_tables(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    count = Counter()
    for name, column in (("drink_feed", "key"), ("nutrition_feed", "key"), ("menu_products", "product_name")):
        count.update(r[0] for r in feeds.read_table(spark, folder, name).select(column).collect() if r[0] is not None)
    nfd = lambda s: unicodedata.normalize("NFD", s)
    alike = lambda a, b: nfd(nfd(" ".join(a.split())).casefold()) == nfd(nfd(" ".join(b.split())).casefold())
    want = {(n, min((m for m in count if alike(n, m)), key=lambda m: (-count[m], m)), count[n]) for n in count}
    got = jobs.product_name_catalog(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
