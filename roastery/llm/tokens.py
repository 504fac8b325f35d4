"""Token ids of whole texts, by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os
import re
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 50256
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The rank file's tokenizer backtracks over blanks and breaks off at a run of about a million.
_LONGEST_BLANKS = 100_000
_LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{_LONGEST_BLANKS}}}")


class Vocabulary(NamedTuple):
    """Contents of two files with the same vocabulary: ranks, which are fast to encode by, and a whole tokenizer."""

    ranks: bytes
    tokenizer: bytes


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary files' contents, from ``folder`` or the folder that TOKENIZER_DIR names."""
    contents = []
    for name in (RANKS, TOKENIZER):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            contents.append(f.read())
    return Vocabulary(*contents)


@functools.lru_cache(maxsize=2)
def _by_ranks(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={"<|endoftext|>": END_OF_TEXT})


@functools.lru_cache(maxsize=2)
def _whole_tokenizer(file: bytes, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def shared_vocabulary(spark: SparkSession, folder: str | None = None):
    """The vocabulary as a broadcast, so that only the driver needs the folder. Under three MB."""
    return spark.sparkContext.broadcast(read_vocabulary(folder))


def token_ids(vocabulary: Vocabulary, text: str | None, special: bool = False) -> np.ndarray:
    """Ids of a whole text; none for a null.

    An end-of-text token that is written out in a text gets its own id if
    ``special``, and is ordinary text otherwise.
    """
    text = text or ""
    if len(text) >= _LONGEST_BLANKS and _LONG_BLANKS.search(text):
        return np.asarray(_whole_tokenizer(vocabulary.tokenizer, special).encode(text, add_special_tokens=False).ids, np.uint32)
    tokenizer = _by_ranks(vocabulary.ranks)
    return np.asarray(tokenizer.encode(text, allowed_special="all") if special else tokenizer.encode_ordinary(text), np.uint32)
