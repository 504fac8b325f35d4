"""Line dedup against a plain version, and an index that forgets."""

import re
from collections import defaultdict

import numpy as np
import pytest

from roastery.llm import cuckoo
from roastery.llm.line_dedup import add_documents, drop_repeated_lines, empty_index, line_references, remove_documents, remove_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"
ROWS = [
    (5, "A shared line here\n\nown line number five", "x"), (2, "  a SHARED line here\t\nshort\nshort", None), (9, "short\na shared line here", "y"),
    (7, None, None), (8, "", None), (1, "éééééééééé\nown line number one\r", None), (3, "éééééééééé\néééééé\n" * 3, None), (4, "own line number one", None),
    (10, "\n".join(f"line of a long text {i % 700}" for i in range(9000)), None), (11, "line of a long text 3\nÉÉÉÉÉÉÉÉÉÉ", None),
]


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain(rows):
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 10:
                holders[key_of(line)].add(doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or min(holders[key_of(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def result(df):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


def test_equals_plain_version(spark):
    assert result(remove_repeated_lines(spark.createDataFrame(ROWS, SCHEMA))) == plain(ROWS)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_come_and_go(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    first, second = docs.where("doc_id > 4"), docs.where("doc_id <= 4")
    index = add_documents(empty_index(spark, 10), line_references(first))
    before = sorted(map(tuple, index.counts.collect()))
    both = add_documents(index, line_references(second))
    assert result(drop_repeated_lines(docs, both)) == plain(ROWS)
    # Of the second load's lines, only those that the first holds too are looked up.
    known = {(r["key_a"], r["key_b"]) for r in index.counts.collect()}
    looked_up = {(r["key_a"], r["key_b"]) for r in both.additions.where("again").collect()}
    held = {(r["key_a"], r["key_b"]) for r in line_references(second).collect()}
    assert looked_up == known & held and looked_up != held
    again = remove_documents(both, second.select("doc_id"))
    assert sorted(map(tuple, again.counts.collect())) == before
    assert result(drop_repeated_lines(first, again)) == plain([r for r in ROWS if r[0] > 4])


def test_many_small_loads_equal_one(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    index = empty_index(spark, 10)
    for ids in ((7, 8), (5, 2, 10), (9, 11), (1, 3, 4)):
        index = add_documents(index, line_references(docs.where(docs["doc_id"].isin(*ids))))
    assert result(drop_repeated_lines(docs, index)) == plain(ROWS)
    # Documents that went and come back count as before.
    gone = docs.where("doc_id IN (2, 10, 3)")
    index = add_documents(remove_documents(index, gone), line_references(gone))
    assert result(drop_repeated_lines(docs, index)) == plain(ROWS)


@pytest.mark.parametrize("n", [0, 1, 1000, 50_000])
def test_cuckoo_filter(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, 2 * n, dtype=np.uint64)
    cells = cuckoo.add(cuckoo.empty_cells(2 * n), keys)
    assert cuckoo.contains(cells, keys).all()
    left = cuckoo.remove(cells, keys[:n])
    assert cuckoo.contains(left, keys[n:]).all()
    assert cuckoo.contains(left, keys[:n]).mean() < 0.01 if n > 1 else True
    assert not cuckoo.remove(left, keys[n:]).any()


def test_lines_that_power_sums_confuse_stay(spark):
    # A pattern made up for the test: sums of powers modulo 2^64 are equal for it and its opposite.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows = [(1, one, 1, 2), (2, one.translate({97: "b", 98: "a"}), 1, 2)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, drop_a int, dropped_from int")).collect()
    assert [r["n_dropped"] for r in found] == [0, 0]
