"""Language identification from character n-grams.

A multinomial logistic regression over hashed TF-IDF n-grams of one to three
characters. Document frequencies are counted over all training documents. The
weights are fitted with follow-the-regularised-leader (FTRL-proximal) steps
under an elastic-net penalty, which keeps most of them at zero, on a bounded
sample of whole texts by language. A temperature fitted on texts kept out of
that turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.arrowmap import append_columns
from roastery.llm.textarrays import LOWER, text_buffer

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
_CHUNK = 1 << 16
UNKNOWN = "und"

# ASCII letters in lower case; every other ASCII byte reads as a space.
_FOLD = np.array([int(LOWER[b]) if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)


def _characters(raw: np.ndarray) -> np.ndarray:
    """A number for each character of UTF-8 bytes: equal for equal characters."""
    lead = (raw & 0xC0) != 0x80
    if lead.all():
        return _FOLD[raw]
    at = np.flatnonzero(lead)
    chars, width = _FOLD[raw[at]], np.diff(at, append=len(raw))
    for k in range(1, 4):
        more = width > k
        if more.any():
            chars[more] = chars[more] * np.uint32(64) + (raw[at[more] + k] & 0x3F)
    return chars


def gram_buckets(raw: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all 1-, 2- and 3-character n-grams of one text, chunk by chunk."""
    chars = _characters(raw)
    for at in range(0, len(chars), _CHUNK):
        part = chars[at:at + _CHUNK + 2]
        own, gram = min(_CHUNK, len(chars) - at), np.zeros(len(part), np.uint32)
        for n in range(3):
            gram = gram[:len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(n + 1)
            hashed = gram[:own] * np.uint32(0x9E3779B1)
            yield ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` include the inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, raw: np.ndarray) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(raw):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        z = total / max(n, 1) + self.bias
        z = np.exp(z - z.max())
        return z / z.sum()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
    for batch in batches:
        raw, offsets = text_buffer(batch.column(0))
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            for buckets in gram_buckets(raw[a:b]):
                seen[buckets] = True
            counts += seen
            seen[:] = False
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_buffer(batch.column("text"))
        ids, counts = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            count = np.zeros(BUCKETS, np.int64)
            for buckets in gram_buckets(raw[a:b]):
                count += np.bincount(buckets, minlength=BUCKETS)
            found = np.flatnonzero(count)
            ids.append(found.astype(np.uint16).tobytes())
            counts.append(count[found].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], names=["lang", "ids", "counts"])


def fit_language_model(docs: DataFrame, key: str = "doc_id", texts_per_language: int = 1000, alpha: float = 0.5,
                       l1: float = 0.02, l2: float = 0.1, epochs: int = 4) -> LanguageModel:
    """Fit on ``docs`` (key, text, lang); rows without a language or text are left out.

    Document frequencies cover every row. The weights are fitted on about
    ``texts_per_language`` whole texts of each language, picked by a hash of
    ``key``, a fifth of them only for the temperature. Without any row that has
    both a text and a language, the model answers ``und`` to every text.
    """
    docs = docs.select(key, "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_language = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not per_language:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted(per_language)
    frequencies = docs.select("text").mapInArrow(_document_frequencies, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    idf = np.full(BUCKETS, np.log1p(sum(per_language.values())) + 1)
    idf[frequencies["bucket"].to_numpy()] -= np.log1p(frequencies["n"].to_numpy())

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / per_language[lang])])
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    rows = docs.where(drawn < share[F.col("lang")]).select("lang", "text") \
        .mapInArrow(_gram_counts, "lang string, ids binary, counts binary").collect()
    examples = []
    for row in rows:
        ids, counts = np.frombuffer(row["ids"], np.uint16), np.frombuffer(row["counts"], np.int32)
        examples.append((languages.index(row["lang"]), ids, _SCALE * counts * idf[ids] / max(counts.sum(), 1)))
    # An order that doesn't depend on how Spark returned the rows.
    examples.sort(key=lambda e: (len(e[1]), e[0], e[1].tobytes()[:64]))
    np.random.default_rng(7).shuffle(examples)
    held = examples[::5] if len(examples) >= 50 else examples
    fitted = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    weights, bias = _ftrl(fitted, len(languages), alpha, l1, l2, epochs)
    temperature = _temperature(held, weights, bias)
    return LanguageModel(languages, (weights * idf[:, None] * _SCALE / temperature).astype(np.float32), bias / temperature)


# Relative n-gram frequencies are small; this brings the features near one.
_SCALE = 100.0


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    return z / z.sum(axis=-1, keepdims=True)


def _ftrl(examples, classes, alpha, l1, l2, epochs):
    """FTRL-proximal: each weight follows from its summed gradients z and squared gradients n."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(rows):
        zr = z[rows]
        shrunk = np.sign(zr) * np.maximum(np.abs(zr) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[rows])) / alpha + l2)

    for _ in range(epochs):
        for label, ids, values in examples:
            rows, x = np.append(ids.astype(np.int64), BUCKETS), np.append(values, 1.0)  # the last row is the bias
            w = weights(rows)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[rows] + gradient ** 2
            z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n[rows])) / alpha * w
            n[rows] = grown
    final = weights(np.arange(BUCKETS + 1))
    return final[:-1], final[-1]


def _temperature(examples, weights, bias) -> float:
    """The temperature with the least log loss on ``examples``."""
    labels = np.array([e[0] for e in examples])
    scores = np.array([e[2] @ weights[e[1]] + bias for e in examples])
    grid = np.geomspace(0.25, 20, 101)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (a language of the model) and ``score`` (its probability).

    A text that is null or holds no letter gets ``und`` with score 0. Input
    columns of these two names are replaced; repeated rows are each answered.
    """
    model_ref = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets x languages

    def kernel(column: pa.Array) -> list[pa.Array]:
        fitted = model_ref.value
        raw, offsets = text_buffer(column)
        languages, scores = [], np.zeros(len(column))
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            part = raw[a:b]
            if not fitted.languages or not (_ASCII_LETTER[part[:4096]].any() or any(map(str.isalpha, part.tobytes().decode()))):
                languages.append(UNKNOWN)
                continue
            p = fitted.probabilities(part)
            languages.append(fitted.languages[int(p.argmax())])
            scores[i] = p.max()
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return append_columns(docs, text, "lang_pred string, score double", kernel)


_ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


def predicted_languages(spark, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fixed quarter of them.

    The held-out quarter has crc32(doc_id) mod 4 = 2, so its accuracy can be
    read from the result.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
