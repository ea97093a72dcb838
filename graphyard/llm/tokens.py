"""Byte-level BPE encoding of whole texts with the vocabulary file of a public tokenizer.

The pre-tokenizer never joins a character to white space that follows it, so a text can be cut
before each run of white space and every piece encoded on its own, with the same ids as the
whole. Most words repeat, so each task remembers the ids of the words it has met.
"""

from __future__ import annotations

import array
import json
import os
import re
import sys

import numpy as np
import tiktoken

BYTE_BPE = "byte_bpe_50k.json"
# The split pattern of the byte-level pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_000_000  # words a task remembers
_WORD = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, the pre-tokenizer does not.
_ODD_SPACES = "\x1c\x1d\x1e\x1f"


def tokenizer_path(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the folder of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary(spec: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file's content, special tokens left out."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    spec = json.loads(spec)
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}


class Encoder(dict):
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, spec: str):
        super().__init__()
        ranks = vocabulary(spec)
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_bytes[list(ranks.values())] = [len(k) for k in ranks]

    def _encode(self, text: str) -> bytes:
        ids = array.array("I", self._bpe.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        # A mark after a letter is a token of its own, so only the word before it may be new.
        if word[-1] in ".,;:!?" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; strings of special tokens in it are ordinary text."""
        if any(c in text for c in _ODD_SPACES):
            return self._encode(text)
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


_encoders: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """This process's encoder for a tokenizer file's content."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = Encoder(spec)
    return _encoders[key]
