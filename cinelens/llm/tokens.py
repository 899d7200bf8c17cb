"""Byte-pair token ids of texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
#: White space from this length on is left to the slower library, whose pattern engine has no stack limit.
LONG_GAP = re.compile(r"\s{1000}")


def byte_values() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the bytes: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Ids as ``Tokenizer.from_file(...).encode(text, add_special_tokens=False)`` gives them.

    The vocabulary's merges are ranked by id, so the faster encoder that works on ranks gives the same ids.
    With ``marks``, the name of a special token in a text stands for that token, as in a plain call of the library;
    else it is ordinary text.
    """

    def __init__(self, folder: str):
        path = os.path.join(folder, VOCABULARY)
        self.marked, self.exact = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        values = byte_values()
        self.special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        ranks = {bytes(map(values.__getitem__, piece)): i for piece, i in self.exact.get_vocab(False).items() if piece not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, marks: bool = False) -> list[int]:
        if marks and any(name in text for name in self.special):
            return self.marked.encode(text, add_special_tokens=False).ids
        if LONG_GAP.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def array(self, text: str, end: int | None = None, marks: bool = False) -> np.ndarray:
        """Ids as little-endian 32-bit integers, with ``end`` after them if given."""
        ids = self.ids(text, marks)
        if end is not None:
            ids.append(end)
        return np.array(ids, "<u4")


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """The process's encoder for a tokenizer folder."""
    return Encoder(folder)
