"""Removal of long byte strings that occur more than once in a corpus, by a distributed sparse suffix sort.

Every 200-byte window selects an anchor, the gram in it with the smallest hash.  Equal windows select the same
anchor at the same place, so it is enough to compare suffixes that start at equal anchors.  All windows that
share an anchor form its context.  Contexts that occur twice settle nearly all repeats by their hash alone.
The rest, around the ends of repeated passages, is settled by sorting the suffixes and the reversed prefixes of
the contexts at the anchor: prefix polynomial hashes and a binary search find how far two of them agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.near_duplicates import text_key
from cinelens.llm.storage import written
from cinelens.llm.words import buffers, mix, powers, prefix_hashes, slices

LENGTH = 200
GRAM = 24
GRAMS = LENGTH - GRAM + 1
PLACE_BITS = 24
SLICE = 2 << 20
#: Contexts whose suffixes are sorted at once; a longer run of one gram is taken whole.
BATCH = 4096


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, anchor, first window, last window, gram hash, context hash) of all anchors; places are in ``data``.

    A window selects the leftmost of its grams with the smallest hash.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    s, back = prefix_hashes(data), powers(len(data) + 1)[1]
    gram = mix((s[GRAM:] - s[:-GRAM]) * back[: len(s) - GRAM])
    bits = max(PLACE_BITS, len(data).bit_length())
    least = (gram >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < GRAMS:
        least = np.minimum(least[: n], least[GRAMS - width: GRAMS - width + n])
    chosen = (least[:n] & np.uint64((1 << bits) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(bounds) >= LENGTH)
    inside[bounds[long]] += 1
    inside[bounds[long + 1] - LENGTH + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside)[:n] > 0)
    if not len(start):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    at = chosen[start]
    head = np.concatenate([[True], at[1:] != at[:-1]])
    first, last, at = start[head], start[np.concatenate([head[1:], [True]])], at[head]
    context = mix(mix((s[last + LENGTH] - s[first]) * back[first]) + ((at - first) * 256 + last - first).astype(np.uint64))
    return np.searchsorted(bounds, first, "right") - 1, at, first, last, gram[at], context


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column("text"), SLICE):
            part = batch.slice(lo, hi - lo)
            data, bounds = buffers(part.column("text"))
            text, at, first, last, gram, context = anchors(data, bounds)
            place = (first - bounds[text]) * 65536 + (at - first) * 256 + last - first
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), pa.array(place), pa.array(gram.view(np.int64)),
                                              pa.array(context.view(np.int64))], ["key", "place", "gram", "context"])


def agreement(a: list[int], b: list[int]) -> int:
    """How many first bytes two strings share, by binary search over their prefix hashes."""
    low, high = 0, min(len(a), len(b)) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle] == b[middle]:
            low = middle
        else:
            high = middle - 1
    return low


def suffix_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of the strings, and how many first bytes each shares with the one before it.

    Comparisons of the merge sort take a logarithmic number of hash comparisons; the bytes found equal are
    compared once more, so a hash collision cannot pass.
    """
    hashes = []
    for s in strings:
        hashes.append(prefix_hashes(np.frombuffer(s, np.uint8)).tolist())

    def shared(i: int, j: int) -> int:
        n = agreement(hashes[i], hashes[j])
        if strings[i][:n] != strings[j][:n]:
            n = next(k for k in range(n) if strings[i][k] != strings[j][k])
        return n

    def compare(i: int, j: int) -> int:
        n = shared(i, j)
        x, y = strings[i][n: n + 1], strings[j][n: n + 1]
        return (x > y) - (x < y)

    order = sorted(range(len(strings)), key=cmp_to_key(compare))
    return order, [0] + [shared(i, j) for i, j in zip(order, order[1:], strict=False)]


def repeated_windows(groups: list[list[tuple[bytes, int]]]) -> np.ndarray:
    """Which windows of contexts also occur in another context of their group.

    A group has distinct (context, place of the anchor in it) with one gram.  Row i of the result tells for each
    d whether the window that starts d bytes before the anchor of the i-th context is repeated: another context
    must share the d bytes before the anchor and the 200 - d from it on.
    """
    size = sum(map(len, groups))
    order, common = np.zeros((2, size), np.int64), np.zeros((2, size), np.int64)
    base = 0
    for group in groups:
        for side, strings in enumerate(([c[at:] for c, at in group], [c[:at][::-1] for c, at in group])):
            sequence, shared = suffix_sort(strings)
            order[side, base: base + len(group)] = np.array(sequence) + base
            common[side, base: base + len(group)] = shared
        base += len(group)
    owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    new_group = np.concatenate([[True], owner[1:] != owner[:-1]])
    repeated = np.zeros((size, GRAMS), bool)
    before = np.concatenate([[at for _, at in g] for g in groups])
    after = np.concatenate([[len(c) - at for c, at in g] for g in groups])
    for d in range(GRAMS):
        classes = np.zeros((2, size), np.int64)
        for side, need in enumerate((LENGTH - d, d)):
            classes[side, order[side]] = np.cumsum(new_group | (common[side] < need))
        both = classes[0] * (size + 1) + classes[1]
        able = np.flatnonzero((before >= d) & (after >= LENGTH - d))
        _, inverse, n = np.unique(both[able], return_inverse=True, return_counts=True)
        repeated[able, d] = n[inverse] > 1
    return repeated


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts that must be compared, cut out of their texts."""
    for batch in batches:
        keys, places, grams, contexts = [], [], [], []
        for key, text, wanted in zip(*(batch.column(c) for c in ("key", "text", "wanted")), strict=True):
            data = text.as_py().encode()
            for one in wanted.as_py():
                first, last = one["place"] >> 16, (one["place"] >> 16) + (one["place"] & 255)
                keys.append(key.as_py())
                places.append(one["place"])
                grams.append(one["gram"])
                contexts.append(data[first: last + LENGTH])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(places, pa.int64()), pa.array(grams, pa.int64()),
                                          pa.array(contexts, pa.binary())], ["key", "place", "gram", "bytes"])


def _partial_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated byte ranges of contexts that come sorted by gram."""

    def settle(rows: list[dict]) -> pa.RecordBatch:
        groups: dict[int, dict[tuple[bytes, int], list[dict]]] = {}
        for row in rows:
            groups.setdefault(row["gram"], {}).setdefault((row["bytes"], row["place"] >> 8 & 255), []).append(row)
        several = [g for g in groups.values() if len(g) > 1]
        out: list[tuple[bytes, int, int]] = []
        if several:
            repeated = repeated_windows([list(g) for g in several])
            owners = [owner for g in several for owner in g.values()]
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            for (i, low), (_, high) in zip(np.argwhere(edges == 1).tolist(), np.argwhere(edges == -1).tolist(), strict=True):
                for row in owners[i]:
                    at = (row["place"] >> 16) + (row["place"] >> 8 & 255)
                    out.append((row["key"], at - high + 1, at - low + LENGTH))
        keys, lows, highs = zip(*out, strict=True) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(lows, pa.int64()), pa.array(highs, pa.int64())], ["key", "low", "high"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(held) >= BATCH and row["gram"] != held[-1]["gram"]:
                yield settle(held)
                held = []
            held.append(row)
    if held:
        yield settle(held)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (``key`` of the text, ``low``, ``high``) whose 200-byte windows all start elsewhere, too."""
    texts = docs.select(text_key(), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("gram").orderBy("context")
    found = (texts.mapInArrow(_anchor_rows, "key binary, place long, gram long, context long")
             .withColumn("before", F.lag("context").over(same)).withColumn("after", F.lead("context").over(same))
             .where("before IS NOT NULL OR after IS NOT NULL")
             .withColumn("whole", F.expr("context <=> before OR context <=> after"))
             .withColumn("other", F.expr("coalesce(context != before, false) OR coalesce(context != after, false)")))
    marked = written(found.drop("before", "after", "context"), "repeated_text")
    whole = marked.where("whole").select("key", F.expr("place >> 16").alias("low"),
                                         F.expr(f"(place >> 16) + (place & 255) + {LENGTH}").alias("high"))
    wanted = marked.where("other").groupBy("key").agg(F.collect_set(F.struct("place", "gram")).alias("wanted"))
    partial = (texts.dropDuplicates(["key"]).join(wanted, "key").mapInArrow(_context_rows, "key binary, place long, gram long, bytes binary")
               .repartition("gram").sortWithinPartitions("gram").mapInArrow(_partial_ranges, "key binary, low long, high long"))
    return written(whole.union(partial).distinct(), "repeated_text")


SCHEMA = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def without_ranges(with_text: bool):
    @F.arrow_udf(SCHEMA)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, ranges, strict=True):
            data, kept, at, runs = (text.as_py() or "").encode(), [], 0, 0
            for span in sorted((s["low"], s["high"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    kept.append(data[at: span[0]])
                    runs += 1
                at = max(at, span[1])
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in SCHEMA.split(", ")])

    return cut


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: its bytes, those removed, the maximal removed runs and the digest of what is left.

    A byte goes if any 200-byte string over it also starts elsewhere in the corpus, in the same document or
    another; all copies go.  A null text counts as empty.  ``kept`` has the remaining bytes if ``with_text``.
    """
    ranges = repeated_ranges(docs).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    rows = docs.select("doc_id", "text", text_key("text")).join(ranges, "key", "left")
    out = rows.select("doc_id", without_ranges(with_text)("text", "ranges").alias("r")).select("doc_id", "r.*")
    return out if with_text else out.drop("kept")
