"""Every id of every document lands once, in sequences that are almost full; token files count the same."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from roastery.llm.packing import pack_documents, plan_sequences
from roastery.llm.token_files import count_document_tokens
from roastery.llm.tokens import END_OF_TEXT, read_vocabulary, token_ids


def test_round_trip(spark, odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = pack_documents(docs, capacity=256).toPandas().sort_values(["doc_id", "piece"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc], add_special_tokens=False).ids + [0], "<u4")
        assert own["length"].sum() == len(ids) and list(own["piece"]) == list(range(len(own)))
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
        assert (own["length"][1:] == 256).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 256
    assert set(pieces["doc_id"]) == set(texts)
    assert pack_documents(docs.limit(0)).collect() == []


def test_written_out_special_tokens():
    vocabulary = read_vocabulary()
    for blanks in (" ", " " * 100_000):
        text = f"one{blanks}<|endoftext|>"
        assert list(token_ids(vocabulary, text, special=True)).count(END_OF_TEXT) == 1
        assert END_OF_TEXT not in token_ids(vocabulary, text)


def test_plan_uses_every_piece_and_little_padding():
    for seed in range(5):
        counts = np.random.default_rng(seed).integers(0, 50, 513)
        counts[0] = 0
        plan, used = plan_sequences(counts), np.zeros(513, int)
        for pattern, n in plan:
            assert sum(pattern) <= 512
            for length in pattern:
                used[length] += n
        assert (used == counts).all()
        # Pieces over half a sequence can leave room that no other piece fits.
        assert sum(n for _, n in plan) <= 1.02 * (counts * np.arange(513)).sum() / 512 + 1


def test_token_files(spark, scratch):
    files = {"a": [5, 6, 0, 0, 7, 0], "b": [1] * 9, "c": [], "d": [0], "e": [3, 0, 4, 4]}
    for name, ids in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(np.array(ids, "<u2").tobytes() + b"\1" * (name == "e"))
    for block in (1, 2, 4, 100):
        found = sorted((r["file"][-1], r["document"], r["start"], r["n_tokens"], r["ended"])
                       for r in count_document_tokens(spark, scratch, 0, "<u2", block).collect())
        assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("b", 0, 0, 9, False),
                         ("d", 0, 0, 0, True), ("e", 0, 0, 1, True), ("e", 1, 2, 2, False)]
