"""SimHash classes against all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from roastery.llm import simhash_cover, words
from roastery.llm.simhash_cover import anchors, cell_links, fingerprint, near_duplicate_classes


def plain_fingerprint(text, width=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [found[k:k + width] for k in range(len(found) - width + 1)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(fps):
    """The smallest key that links reach, for each key of ``fps``."""
    label = {k: k for k in fps}
    for a in fps:
        for b in fps:
            if a < b and label[a] != label[b] and (fps[a] ^ fps[b]).bit_count() <= 4:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_every_close_pair_meets_at_a_home():
    rng = np.random.default_rng(2)
    for bits in (21, 22):
        values = rng.integers(0, 1 << bits, 300)
        other = values ^ np.where(rng.random(300) < 0.1, 0, 1 << rng.integers(0, bits, 300))
        owner, anchor, home = anchors(values, bits)
        assert (np.bincount(owner[home], minlength=300) == 1).all()
        homes = dict(zip(owner[home].tolist(), anchor[home].tolist(), strict=True))
        owner, anchor, _ = anchors(other, bits)
        met = set(zip(owner.tolist(), anchor.tolist(), strict=True))
        assert all((i, homes[i]) in met for i in range(300))


@pytest.mark.parametrize("pairs", [1, 50, 1 << 21])
def test_links_connect_what_pairs_do(monkeypatch, pairs):
    monkeypatch.setattr(simhash_cover, "PAIRS", pairs)
    rng = np.random.default_rng(4)
    for _ in range(20):
        centres = rng.integers(0, 1 << 62, 4)
        fp = np.unique(centres[rng.integers(0, 4, 60)] ^ (1 << rng.integers(0, 62, 60)) ^ (1 << rng.integers(0, 62, 60)) ^ (1 << rng.integers(0, 62, 60)))
        cell = rng.integers(0, 3, len(fp))
        a, b = cell_links(cell, fp, np.ones(len(fp), bool))
        for c in range(3):
            own = fp[cell == c].tolist()
            want = classes(dict(enumerate(own)))
            label = {x: x for x in own}
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                if x in label:
                    low, high = sorted((label[x], label[y]))
                    label = {k: low if v == high else v for k, v in label.items()}
            assert len(set(label.values())) == len(set(want.values()))


@pytest.mark.parametrize("task_rows", [1 << 20, 12])
def test_equals_all_pairs(spark, monkeypatch, task_rows):
    # A small task size makes anchors go through blocks.
    monkeypatch.setattr(simhash_cover, "TASK_ROWS", task_rows)
    rng = random.Random(8)
    rows = []
    for _ in range(8):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([2, 5, 60, 200]))]
        for _ in range(rng.choice([1, 3, 14])):
            changed = list(base)
            for _ in range(rng.randrange(3)):
                changed[rng.randrange(len(changed))] = f"edit{rng.randrange(9)}"
            rows.append((500 - len(rows), " ".join(changed)))
    fps = {doc: plain_fingerprint(text) for doc, text in rows}
    want = classes(fps)
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {d: (f"{fps[d]:016x}", want[d]) for d in fps}


def test_odd_rows(spark, odd_docs, monkeypatch):
    rows = odd_docs.collect()
    fps = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows}
    want = classes(fps)
    found = near_duplicate_classes(odd_docs.unionByName(odd_docs.limit(1).selectExpr("CAST(NULL AS LONG) doc_id", "* EXCEPT (doc_id)"))).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found if r["doc_id"] is not None} == {d: (f"{fps[d]:016x}", want[d]) for d in fps}
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert near_duplicate_classes(odd_docs.limit(0)).collect() == []
    # Long texts are read in runs.
    monkeypatch.setattr(words, "RUN_BYTES", 10)
    assert all(fingerprint((r["text"] or "").encode()) == fps[r["doc_id"]] for r in rows if len(r["text"] or "") < 10_000)
