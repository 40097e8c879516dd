"""Token ids of whole texts, from a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary splits text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary, read once where the job starts and sent to its tasks (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
    )


def token_ids(text: str | None, ranks: bytes) -> np.ndarray:
    """The ids of ``text``; NULL counts as empty.  The end-of-text marker in a text is its special id."""
    if not text:
        return np.zeros(0, np.uint32)
    return encoding(ranks).encode_to_numpy(text, allowed_special="all")
