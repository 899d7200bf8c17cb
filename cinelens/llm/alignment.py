"""Alignment of two tokenizers over the same texts: groups of tokens that cover the same bytes, and links between ids.

A document's two token lists are cut wherever a token of both ends at the same byte.  Tokens of one group are
linked with each other.  Over the whole corpus, the number of documents that link two ids tells how well they match.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import written
from cinelens.llm.tokens import byte_values, encoder

PIECES = "piece_bpe_32k.model"
#: Links that are expanded at once.
LINKS_AT_ONCE = 1 << 20
#: The counts of linked id pairs are sent whole to every task up to this many pairs (of 24 bytes), and joined by a shuffle beyond.
BROADCAST_PAIRS = 4_000_000


class PieceEncoder:
    """Ids of a sentence-piece model, and the bytes that each id stands for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = []
        for piece in map(self.model.id_to_piece, range(self.model.get_piece_size())):
            code = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.bytes.append(bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode())


class Sides:
    """Both tokenizers of a folder: their encoders, and the bytes, byte counts and written numbers of all ids."""

    def __init__(self, folder: str):
        self.byte_level, self.pieces = encoder(folder), PieceEncoder(os.path.join(folder, PIECES))
        values, words = byte_values(), self.byte_level.exact.get_vocab()
        left = [b""] * (max(words.values()) + 1)
        for word, i in words.items():
            left[i] = bytes(map(values.__getitem__, word)) if all(c in values for c in word) else word.encode()
        self.bytes = left, self.pieces.bytes
        self.sizes = [np.array([len(b) for b in side]) for side in self.bytes]
        # An id is followed by a comma within its group, and by the sign of its side at the end of it.
        self.written = [np.array([[f"{i}{end}" for i in range(len(side))] for end in (",", sign)], object) for side, sign in zip(self.bytes, "|;")]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides for a blank and the text; none if a side does not give back its bytes.

        Byte-level tokens are parts of the text, so all of its bytes are there if their number is.
        """
        a, pieces = self.byte_level.array(" " + text).astype(np.int64), self.pieces.model.encode(text, num_threads=1)
        whole = (" " + text).encode()
        if not text or self.sizes[0][a].sum() != len(whole) or b"".join(map(self.bytes[1].__getitem__, pieces)) != whole:
            return np.zeros((2, 0), np.int64)
        return a, np.array(pieces, np.int64)


@lru_cache(maxsize=2)
def sides(folder: str) -> Sides:
    """The process's tokenizers for a folder."""
    return Sides(folder)


def groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups of two token lists end, as positions in each list (exclusive)."""
    index = dict(zip(np.cumsum(a_sizes).tolist(), range(1, len(a_sizes) + 1)))
    met = np.fromiter(map(index.get, np.cumsum(b_sizes).tolist(), repeat(0)), np.int64, len(b_sizes))
    shared = np.flatnonzero(met)
    return met[shared], shared + 1


def group_sizes(ends: np.ndarray) -> np.ndarray:
    sizes = ends.copy()
    sizes[1:] -= ends[:-1]
    return sizes


def linked_pairs(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs, as a * 2**32 + b, and how many links each has.

    Groups are expanded slice by slice; one with very many links is first reduced to its distinct ids.
    """
    a_sizes, b_sizes = group_sizes(a_ends), group_sizes(b_ends)
    links = a_sizes * b_sizes
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    large = np.flatnonzero(links > LINKS_AT_ONCE)
    for g in large.tolist():
        (x, nx), (y, ny) = (np.unique(ids[end - size: end], return_counts=True) for ids, end, size in ((a, a_ends[g], a_sizes[g]), (b, b_ends[g], b_sizes[g])))
        for k in range(0, len(x), step := max(1, LINKS_AT_ONCE // len(y))):
            keys.append(((x[k: k + step, None] << 32) + y).ravel())
            counts.append((nx[k: k + step, None] * ny).ravel())
    small = np.flatnonzero(links <= LINKS_AT_ONCE)
    part = np.cumsum(links[small]) // LINKS_AT_ONCE
    for at in np.split(small, np.flatnonzero(np.diff(part)) + 1):
        nth = np.arange(links[at].sum()) - np.repeat(np.cumsum(links[at]) - links[at], links[at])
        width = np.repeat(b_sizes[at], links[at])
        first = np.repeat(a_ends[at] - a_sizes[at], links[at]), np.repeat(b_ends[at] - b_sizes[at], links[at])
        key, n = np.unique((a[first[0] + nth // width] << 32) + b[first[1] + nth % width], return_counts=True)
        keys.append(key)
        counts.append(n)
    if len(keys) == 2:
        return keys[1], counts[1]
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def group_text(tokens: Sides, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
    """All groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order."""
    out = np.empty(len(a) + len(b), object)
    for side, ids, ends, others in ((0, a, a_ends, np.append(0, b_ends[:-1])), (1, b, b_ends, a_ends)):
        last = np.zeros(len(ids), np.int64)
        last[ends - 1] = 1
        out[np.arange(len(ids)) + np.repeat(others, group_sizes(ends))] = tokens.written[side][last, ids]
    return "".join(out.tolist())[:-1]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every document's token and group counts, the digest of its groups, and its linked id pairs with their links.

    A pair is a * 2**32 + b.  Texts that are null or empty, or that a tokenizer changes, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sides(tokenizer_dir)
        for batch in batches:
            rows, held = [], 0
            for k, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True), 1):
                a, b = tokens.encode(text.as_py() or "")
                a_ends, b_ends = groups(tokens.sizes[0][a], tokens.sizes[1][b])
                pairs, times = linked_pairs(a, b, a_ends, b_ends)
                digest = hashlib.sha256(group_text(tokens, a, b, a_ends, b_ends).encode()).hexdigest() if len(a) else ""
                rows.append((doc, len(a), len(b), len(a_ends), int(times.sum()), digest, pairs, times))
                held += len(pairs)
                if held > LINKS_AT_ONCE or k == batch.num_rows:
                    doc, n_a, n_b, n_groups, n_links, digest, pairs, times = zip(*rows)
                    bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (pairs, times)]
                    numbers = [pa.array(x, pa.int64()) for x in (doc, n_a, n_b, n_groups, n_links)]
                    yield pa.RecordBatch.from_arrays([*numbers, pa.array(digest, pa.string()), *lists], re.findall(r"(\w+) [\w<>]+", ALIGNED))
                    rows, held = [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """``pair, n, is_best``: in how many documents two ids are linked, and whether no other id is linked more often with the first."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = written(counts, "pair_counts")
    first = lambda pair: F.shiftright(pair, 32)
    top = counts.groupBy(first("pair").alias("a")).agg(F.max("n").alias("top"))
    return counts.join(top, first("pair") == F.col("a")).select("pair", "n", (F.col("n") == F.col("top")).alias("is_best"))


def alignment_scores(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment, judged by the whole corpus.

    ``n_a, n_b`` are its tokens by the byte-level and by the piece vocabulary, ``n_groups`` and ``n_links`` the
    groups and the links between tokens of a group, ``n_best`` the links whose ids are linked in as many documents
    as any pair of the first id, ``count_sum`` the number of documents summed over the links, and
    ``groups_sha256`` the digest of :func:`group_text`.  Repeated rows count as documents of their own.  Texts that
    are null or empty, or that a tokenizer does not give back unchanged, have zeros and an empty digest.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    aligned = written(align(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = written(pair_documents(aligned), "pair_documents")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    judged = (links.join(counts, F.col("pairs") == F.col("pair")).groupBy("row")
              .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.drop("pairs", "times").join(judged, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
