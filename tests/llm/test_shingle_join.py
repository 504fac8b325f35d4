"""The join against all pairs."""

import random
import re
import time

import numpy as np
import pytest

from roastery.llm import shingle_join
from roastery.llm.shingle_join import join_similar, keep_one_of_similar
from roastery.llm.trie import SetTrie


def plain(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


@pytest.mark.parametrize("tree", [1 << 21, 200])
def test_equals_all_pairs(spark, monkeypatch, tree):
    # A small tree size makes families go through blocks.
    monkeypatch.setattr(shingle_join, "TREE_SHINGLES", tree)
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 4, 30, 90]))]
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "edit" + str(rng.randrange(5))
            rows.append((1000 - len(rows), " ".join(words)))
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain(rows, 4, 85)


def test_odd_rows(spark, odd_docs):
    rows = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    found = join_similar(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain(rows, 5, 80)
    assert keep_one_of_similar(odd_docs).columns == odd_docs.columns
    assert join_similar(odd_docs.limit(0)).collect() == []


def test_repeated_rows_count_once(spark):
    words = lambda name, a, b: " ".join(f"{name}{i}" for i in range(a, b))
    # Documents 1 and 2 share 45 of 100 words; the others of document 2 occur elsewhere too.
    rows = [(1, words("a", 0, 100)), (1, words("a", 0, 100)), (2, words("a", 0, 45) + " " + words("b", 0, 55)),
            *[(10 + k, words("b", k % 2 * 28, k % 2 * 27 + 28) + " " + words(f"c{k}-", 0, 72)) for k in range(8)]]
    more = [(5, words("a", 0, 99)), (None, "x"), (None, "x")]
    schema = "doc_id long, text string"
    found = join_similar(spark.createDataFrame(rows, schema), 1, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain(rows, 1, 80)
    kept = [tuple(r) for r in keep_one_of_similar(spark.createDataFrame(rows + more, schema), 1, 80).collect()]
    assert sorted(kept, key=str) == sorted(rows[1:] + more[1:], key=str)


def test_trie_merges_exactly_the_similar_sets():
    rng = np.random.default_rng(1)
    for _ in range(50):
        base = [rng.choice(60, 25, replace=False) for _ in range(3)]
        sets = [np.unique(np.setxor1d(base[rng.integers(3)], rng.choice(60, rng.integers(4), replace=False))) for _ in range(15)]
        got = SetTrie(sets, np.array([len(s) for s in sets])).join(np.arange(len(sets)), 85)
        want = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                common = len(np.intersect1d(a, b))
                if 100 * common >= 85 * (len(a) + len(b) - common):
                    low, high = sorted((want[i], want[j]))
                    want = [low if x == high else x for x in want]
        assert [[a == b for b in got] for a in got] == [[a == b for b in want] for a in want]


def test_many_dissimilar_sets_take_little_time():
    rng = np.random.default_rng(6)
    sets = [np.unique(s) for s in rng.integers(0, 200_000, (100_000, 3))]
    started = time.perf_counter()
    merged = SetTrie(sets, np.array([len(s) for s in sets])).join(np.arange(len(sets)), 85)
    assert time.perf_counter() - started < 60
    assert len(np.unique(merged)) == len({s.tobytes() for s in sets})
