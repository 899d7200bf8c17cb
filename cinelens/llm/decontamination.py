"""Benchmark passages in documents, found by spaced seeds so that replaced words do not hide them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import written
from cinelens.llm.words import BASE, buffers, lower, mix, slices, word_hashes

#: Word positions that a seed reads (1) and ignores (0).
MASKS = ("111111", "1101011001", "10110010111")
#: Masks for items that are shorter than a stretch.  Items of up to EXACT words must occur as they are.  Longer ones
#: may differ in one word, or in two from ten words on, so one of their first two or three runs of RUN words is intact.
SHORT_MASKS = ("1", "11", "111", "1111", "11111")
EXACT, RUN = 5, 3
#: Words that are compared around a hit, and the share of them that must agree.
STRETCH, AGREE = 13, 0.8
FILTER_BITS = 22
#: Benchmark words that one pass over the documents holds in each task.
PASS_WORDS = 2_000_000

SCHEMA = "array<struct<item: long, start_word: long, n_words: long, n_equal: long>>"


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each window's words that the mask reads."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for k in (k for k, bit in enumerate(mask) if bit == "1"):
        total += hashes[k: k + n]
        total *= np.uint64(BASE)
    return mix(total)


def short_seeds(size: np.ndarray, place: np.ndarray, mask: str) -> np.ndarray:
    """Which windows of items of ``size`` words, starting at word ``place`` of the item, are seeds of a short mask."""
    whole = size == len(mask)
    return whole | ((size > EXACT) & (size < STRETCH) & (place % RUN == 0)) if len(mask) == RUN else whole


class SeedIndex:
    """Sorted seed hashes of benchmark texts, with the text and word where each starts."""

    def __init__(self, texts: list[str | None]):
        data, bounds = buffers(pa.array(texts, pa.string()))
        self.words, self.first, _ = word_hashes(lower(data), bounds)
        self.tables = []
        for mask in MASKS + SHORT_MASKS:
            found = seeds(self.words, mask)
            at = np.arange(len(found))
            item = np.searchsorted(self.first, at, "right") - 1
            inside = item == np.searchsorted(self.first, at + len(mask) - 1, "right") - 1
            if mask in SHORT_MASKS:
                inside &= short_seeds(np.diff(self.first)[item], at - self.first[item], mask)
            found, at = found[inside], at[inside]
            order = np.argsort(found, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[found >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((found[order], at[order], seen))

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, benchmark text, first word, words, equal words) of each verified overlap."""
        places = set()
        for mask, (known, at, seen) in zip(MASKS + SHORT_MASKS, self.tables, strict=True):
            if not len(known):
                continue
            found = seeds(words, mask)
            maybe = np.flatnonzero(seen[found >> np.uint64(64 - FILTER_BITS)])
            lo, hi = (np.searchsorted(known, found[maybe], side) for side in ("left", "right"))
            n = hi - lo
            where = np.repeat(maybe, n)
            there = at[np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            doc = np.searchsorted(first, where, "right") - 1
            places.update(zip(doc.tolist(), (np.searchsorted(self.first, there, "right") - 1).tolist(), (where - there).tolist()))
        out = []
        for doc, item, shift in sorted(places):
            lo = max(self.first[item], first[doc] - shift)
            hi = min(self.first[item + 1], first[doc + 1] - shift)
            equal = self.words[lo:hi] == words[lo + shift: hi + shift]
            size = min(STRETCH, int(self.first[item + 1] - self.first[item]))
            if hi - lo < size:
                continue
            total = np.concatenate([[0], np.cumsum(equal)])
            good = np.flatnonzero(total[size:] - total[:-size] >= (size if size <= EXACT else math.ceil(AGREE * size)))
            if len(good):
                a, b = int(good[0]), int(good[-1]) + size
                out.append((doc, item, int(lo + shift - first[doc]) + a, b - a, int(total[b] - total[a])))
        return out


def seed_passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's seeds for the tasks, in parts of about PASS_WORDS words that are dealt by a hash of the row.

    An ordinary benchmark is one part.  A larger one takes a pass over the documents for each part, so a
    task never holds more than one part.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    parts = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / 6 / PASS_WORDS))
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast((SeedIndex([r[1] for r in rows]), [r[0] for r in rows]))


def leaks(text: Column | str, index: Broadcast) -> Column:
    """The benchmark passages in each text: item, first word, length and equal words of every overlap.

    An overlap is a stretch of at least 13 aligned words (or the whole item, if shorter) of which four fifths
    agree, ignoring ASCII case.  Items under 6 words must occur word for word.  Null texts are ignored.
    """
    kind = pa.list_(pa.struct([("item", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("n_equal", pa.int64())]))

    @F.arrow_udf(SCHEMA)
    def find(column: pa.Array) -> pa.Array:
        (table, items), rows = index.value, []
        for lo, hi in slices(column):
            data, bounds = buffers(column.slice(lo, hi - lo))
            words, first, _ = word_hashes(lower(data), bounds)
            found: list[list[dict]] = [[] for _ in range(hi - lo)]
            for doc, item, start, size, equal in table.overlaps(words, first):
                found[doc].append({"item": items[item], "start_word": start, "n_words": size, "n_equal": equal})
            rows += found
        return pa.array(rows, kind)

    return find(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and overlap with a benchmark item; clean documents have no row."""
    found = [docs.select("doc_id", F.explode(leaks("text", index)).alias("leak")) for index in seed_passes(benchmark)]
    return (reduce(DataFrame.union, found)
            .select("doc_id", F.col("leak.item").alias("item_id"), "leak.start_word", "leak.n_words", "leak.n_equal"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns as they are."""
    for k, index in enumerate(seed_passes(benchmark)):
        docs = (written(docs, "decontamination") if k else docs).where(F.size(leaks("text", index)) == 0)
    return docs
