"""Vectorised parts of the corpus operators against plain loops that say the same in the simplest way."""

import random
from collections import Counter

import numpy as np

from roastery.llm.decontamination import SHINGLE_WORDS, SIMILARITY, find_benchmark_passages
from roastery.llm.language_id import BUCKETS, LanguageModel, gram_buckets
from roastery.llm.packing import plan_sequences
from roastery.llm.secrets import scan


def test_language_probabilities():
    rng = np.random.default_rng(2)
    model = LanguageModel(["a", "b", "c"], rng.normal(size=(BUCKETS, 3)).astype(np.float32), np.array([0.1, 0.0, -0.3]))
    raw = lambda text: np.frombuffer(text.encode(), np.uint8)
    buckets: dict[str, int] = {}
    for text in ("Déjà vu, 1 día 😀 мир", "x", "ab", "Ünï cödé " * 9000):  # the last one runs over several chunks
        total, n = np.zeros(3), 0
        for size in (1, 2, 3):
            for gram, times in Counter(text[i:i + size] for i in range(len(text) - size + 1)).items():
                if gram not in buckets:
                    buckets[gram] = int(list(gram_buckets(raw(gram)))[size - 1][0])
                total, n = total + times * model.weights[buckets[gram]].astype(float), n + times
        odds = np.exp(total / n + model.bias)
        assert np.allclose(model.probabilities(raw(text)), odds / odds.sum(), atol=1e-6)


def test_packing_needs_no_more_than_plain_best_fit():
    for seed in range(6):
        rng = np.random.default_rng(seed)
        lengths = np.minimum(rng.lognormal(3.5, 1, 3000).astype(int) + 1, 256)
        free: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [(room, i) for i, room in enumerate(free) if room >= length]
            if fitting:
                free[min(fitting)[1]] -= length
            else:
                free.append(256 - length)
        assert sum(n for _, n in plan_sequences(np.bincount(lengths, minlength=257))) <= len(free)


def test_benchmark_search_finds_what_all_windows_hold(spark):
    """Every window of every document is compared with every item of its size."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    items = {i: rng.choices(words, k=rng.randint(12, 60)) for i in range(40)}
    docs = {}
    for d in range(300):
        passage = list(items[rng.randrange(40)])
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] = rng.choice(words)
        docs[d] = rng.choices(words, k=rng.randint(0, 80)) + passage + rng.choices(words, k=rng.randint(0, 80))
    bag = lambda run: Counter(tuple(run[i:i + SHINGLE_WORDS]) for i in range(len(run) - SHINGLE_WORDS + 1))
    bags, truth = {i: bag(item) for i, item in items.items()}, set()
    for d, text in docs.items():
        for i, item in items.items():
            for start in range(len(text) - len(item) + 1):
                window = text[start:start + len(item)]
                if sum(a == b for a, b in zip(window, item, strict=True)) < SHINGLE_WORDS:
                    continue  # words are only replaced here, so similar windows agree in most places
                own = bag(window)
                if (own & bags[i]).total() >= SIMILARITY * (own | bags[i]).total():
                    truth.add((d, i))
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{key} long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert len(truth) > 100 and found <= truth
    assert len(found) >= 0.99 * len(truth)


def test_credentials_letter_by_letter():
    """Made-up texts of fragments of credentials, read by a plain left-to-right scan."""
    rng = random.Random(4)
    fragments = ["Password", "api_key", "APIKEY", "token", "secret", "passwd", '"', "'", " ", "  ", ":", "=", "abc", "0a1b2c3d4e5f", "AKIA", "ABCD1234", "é", "\n", "ſ", "K", "-", "/x"]

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"

    def assigned(text, at):
        """Where the value that is assigned at ``at`` begins and ends, if one is."""
        for key in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(key)].isascii() and text[at:at + len(key)].lower() == key:
                p = at + len(key)
                p += text[p:p + 1] in ('"', "'") and p < len(text)
                p = run(text, p, " ")
                if text[p:p + 1] not in (":", "="):
                    return None
                # An equals sign may also belong to the value, but only the first sign can't.
                p = run(text, p + 1, " ")
                p += text[p:p + 1] in ('"', "'") and p < len(text)
                end = run(text, p, lower + lower.upper() + digits + "+/_.=-")
                return (p, end) if end > p else None
        return None

    for _ in range(3000):
        text, truth = "".join(rng.choices(fragments, k=rng.randint(1, 14))), []
        at = 0
        while at < len(text):
            value = assigned(text, at)
            if value and value[1] - value[0] >= 6:
                truth.append(("assign", at, value[1]))
            at = value[1] if value else at + 1
        at = 0
        while at < len(text):
            end = run(text, at + 4, lower.upper() + digits) if text.startswith("AKIA", at) else at
            if end - at >= 20:
                truth.append(("access", at, end))
            at = end if end > at + 4 else at + 1
        at = 0
        while at < len(text):
            end = run(text, at, digits + "abcdef")
            if end - at >= 24:
                truth.append(("hex", at, end))
            at = max(end, at + 1)
        assert scan(text) == truth, text
