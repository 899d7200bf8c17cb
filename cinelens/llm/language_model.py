"""Interpolated modified Kneser-Ney bigram model: counted by Spark, kept as sorted hash arrays in files that the
workers map into memory to score texts.

Tokens are the words of a text in lower case and one end token; the first word follows a start mark.  A pair's
probability is its discounted share of the first word's followers, plus what the discounts free times the second
word's share of all distinct pairs, which in turn is discounted and interpolated with a uniform distribution.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import written
from cinelens.llm.words import buffers, lower, mix, slices, word_hashes
from cinelens.sources.storage import job_dir

START, END = np.uint64(1), np.uint64(2)
#: Characters of text whose pairs one bucket of the model holds on average.
BUCKET_CHARS = 24_000_000
#: Buckets over which the followers of one word are spread.
SPREAD = 8
WORD_STATS = ("total", "seen_after", "once", "twice", "more")


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(previous token, token, bounds of the texts) of all tokens, as hashes; every text has an end token."""
    data, bounds = buffers(texts)
    words, first, _ = word_hashes(lower(data), bounds)
    tokens = np.insert(words, first[1:], END)
    ends = first + np.arange(len(first))
    before = np.concatenate([[START], tokens[:-1]])
    before[ends[:-1]] = START
    return before, tokens, ends


def bucket_of(before: np.ndarray, token: np.ndarray, buckets: int) -> np.ndarray:
    """A word's pairs are dealt to SPREAD buckets by the second word, so no bucket holds all of a common word."""
    return (mix(before + (token >> np.uint64(40)) % np.uint64(SPREAD)) % np.uint64(buckets)).astype(np.int64)


def pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def merge_pairs(before: np.ndarray, token: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their summed counts, ordered by the hash of the pair."""
    key = pair_key(before, token)
    order = np.argsort(key)
    key = key[order]
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    total = np.add.reduceat(count[order], head, dtype=np.uint64) if len(head) else np.zeros(0, np.uint64)
    return before[order[head]], token[order[head]], total


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array file of the model under a temporary name and move it into place, so retries do no harm."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(draft) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(np.ascontiguousarray(array).view(np.uint8).data)
    fs.move(draft, f"{path}/{name}.npy")


@lru_cache(maxsize=4096)
def load_array(folder: str, name: str) -> np.ndarray:
    """Map an array file into memory; from a remote store it is copied to the worker's own folder first."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    file = f"{path}/{name}.npy"
    if not isinstance(fs, pyarrow.fs.LocalFileSystem):
        import tempfile
        local = os.path.join(tempfile.mkdtemp(prefix="model-"), f"{name}.npy")
        pyarrow.fs.copy_files(file, local, source_filesystem=fs, destination_filesystem=pyarrow.fs.LocalFileSystem())
        file = local
    return np.load(file, mmap_mode="r")


def look_up(folder: str, kind: str, bucket: np.ndarray, key: np.ndarray, columns: int) -> np.ndarray:
    """The numbers stored for each key, 0 where the model lacks it."""
    out = np.zeros((len(key), columns), np.int64)
    order = np.lexsort((key, bucket))
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        b = int(bucket[part[0]])
        keys, values = load_array(folder, f"{kind}-keys-{b}"), load_array(folder, f"{kind}-values-{b}")
        if len(keys):
            at = np.minimum(np.searchsorted(keys, key[part]), len(keys) - 1)
            hit = keys[at] == key[part]
            out[part[hit]] = values[at[hit]].reshape(-1, columns)
    return out


def discounts(counts: dict[int, int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and 3 or more, given how many there are of 1 to 4."""
    n = [counts.get(k, 0) for k in range(5)]
    y = n[1] / max(1, n[1] + 2 * n[2])
    raw = [0.0] + [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0] + [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw[1:], 1)])


class Model:
    """The fitted model: the folder of its arrays, their number of buckets, and its global sums."""

    def __init__(self, folder: str, buckets: int, tokens: int, types: int, pairs: int, pair_discounts: np.ndarray, type_discounts: np.ndarray,
                 type_groups: np.ndarray):
        self.folder, self.buckets, self.tokens, self.types, self.pairs = folder, buckets, tokens, types, pairs
        self.pair_discounts, self.type_discounts = pair_discounts, type_discounts
        self.left = float(type_discounts[1:] @ type_groups) / max(1, pairs)

    def words(self, token: np.ndarray) -> np.ndarray:
        return look_up(self.folder, "words", (token % np.uint64(self.buckets)).astype(np.int64), token, len(WORD_STATS) + 1)

    def log10(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before it, and how often the token was seen in training."""
        every, inverse = np.unique(np.concatenate([before, token]), return_inverse=True)
        stats = self.words(every)
        first, second = stats[inverse[: len(before)]], stats[inverse[len(before):]]
        pairs = look_up(self.folder, "pairs", bucket_of(before, token, self.buckets), pair_key(before, token), 1)[:, 0]
        after = second[:, 1]
        lower_order = (after - self.type_discounts[np.minimum(after, 3)]) / max(1, self.pairs)
        lower_order += (self.left if self.pairs else 1.0) / (self.types + 1)
        followed = first[:, 5]
        free = first[:, 2:5] @ self.pair_discounts[1:]
        share = (pairs - self.pair_discounts[np.minimum(pairs, 3)] + free * lower_order) / np.maximum(followed, 1)
        return np.log10(np.where(followed > 0, share, lower_order)), second[:, 0]


def train(docs: DataFrame) -> Model:
    """Count the texts' token pairs and write the model's arrays; a null text counts as empty.

    Tasks merge their own pairs before the shuffle, and pairs travel as whole arrays per bucket.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(4, math.ceil(chars / BUCKET_CHARS))
    folder = job_dir(docs.sparkSession, "language_model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            before, token, n = merge_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            n = n.astype(np.uint32)
            bucket = bucket_of(before, token, buckets)
            order = np.lexsort((before, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, *(x[order[lo:hi]].tobytes() for x in (before, token, n)))
                    for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if hi > lo]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] + [pa.binary()] * 3, strict=True)],
                                              ["bucket", "before", "token", "n"])

        size = 0
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                before, token, _ = token_pairs(batch.column(0).slice(lo, hi - lo))
                held.append(merge_pairs(before, token, np.ones(len(token), np.uint32)))
                size += len(held[-1][0])
                if size > 6_000_000:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each bucket, write its array of pairs, and pass on what it tells about single words."""

        def finish(bucket: int, parts: list[tuple]) -> pa.RecordBatch:
            before, token, n = merge_pairs(*(np.concatenate([np.frombuffer(p[k], kind) for p in parts])
                                             for k, kind in enumerate((np.uint64, np.uint64, np.uint32))))
            save_array(folder, f"pairs-keys-{bucket}", pair_key(before, token))
            save_array(folder, f"pairs-values-{bucket}", n.astype(np.min_scalar_type(n.max())))
            words, place = np.unique(np.concatenate([before, token]), return_inverse=True)
            left, right = place[: len(before)], place[len(before):]
            tally = lambda at, weight=None: np.bincount(at, weight, len(words)).astype(np.int64)
            columns = [tally(right, n), tally(right), tally(left, n == 1), tally(left, n == 2), tally(left, n > 2), tally(left, n), tally(left, n == 3), tally(left, n == 4)]
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, columns)], ["word", *WORD_STATS, "followed", "three", "four"])

        now, parts = None, []
        for batch in batches:
            for bucket, *part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != now and parts:
                    yield finish(now, parts)
                    parts = []
                now = bucket
                parts.append(part)
        if parts:
            yield finish(now, parts)

    kinds = ", ".join(f"{c} long" for c in ("word", *WORD_STATS, "followed", "three", "four"))
    partial = written(docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, before binary, token binary, n binary")
                      .repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(store, kinds), "language_model")
    words = written(partial.groupBy("word").agg(*(F.sum(c).alias(c) for c in partial.columns[1:])), "language_model")
    sums = words.agg(F.sum("total"), F.count(F.when(F.col("total") > 0, 1)), F.sum("seen_after"), F.sum("once"), F.sum("twice"), F.sum("three"), F.sum("four"),
                     *(F.count(F.when(F.col("seen_after") == k, 1)) for k in (1, 2, 3, 4)), F.count(F.when(F.col("seen_after") > 2, 1))).first()
    tokens, types, pairs, *n = (x or 0 for x in sums)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            word = table.column("word").to_numpy().view(np.uint64)
            values = np.column_stack([table.column(c).to_numpy() for c in (*WORD_STATS, "followed")])
            bucket = word % np.uint64(buckets)
            for b in np.unique(bucket):
                here = np.flatnonzero(bucket == b)
                here = here[np.argsort(word[here])]
                save_array(folder, f"words-keys-{b}", word[here])
                save_array(folder, f"words-values-{b}", values[here])
        yield from ()

    by_bucket = F.expr(f"CAST(pmod(CAST(word AS DECIMAL(38, 0)) + IF(word < 0, 18446744073709551616, 0), {buckets}) AS LONG)")
    words.repartition(buckets, by_bucket).mapInArrow(store_words, "word long").count()
    every = ((kind, b) for kind in ("pairs", "words") for b in range(buckets))
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    present = {f.base_name for f in fs.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))}
    for kind, b in every:
        if f"{kind}-keys-{b}.npy" not in present:
            save_array(folder, f"{kind}-keys-{b}", np.zeros(0, np.uint64))
            save_array(folder, f"{kind}-values-{b}", np.zeros((0, 6) if kind == "words" else 0, np.int64))
    return Model(folder, buckets, tokens, types, pairs, discounts(dict(enumerate(n[:4], 1))), discounts(dict(enumerate(n[4:8], 1))), np.array([n[4], n[5], n[8]], float))


SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def score_documents(docs: DataFrame, held_out: str = "crc32(CAST(doc_id AS STRING)) % 7 = 2") -> DataFrame:
    """One row per document: its tokens, those known from training, and its log10 probability.

    The model learns from the documents outside ``held_out``.  ``base_score`` is the probability under single
    token counts with one added to each; ``score`` is the model's.  A document without an id is not held out.
    """
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    model = train(split.where("NOT held_out"))

    @F.arrow_udf(SCHEMA)
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for lo, hi in slices(texts):
            before, token, ends = token_pairs(texts.slice(lo, hi - lo))
            logs, known = model.log10(before, token)
            base = np.log10((known + 1) / (model.tokens + model.types + 1))
            total = lambda x: pa.array(np.add.reduceat(x, ends[:-1]))
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(ends)), total((known > 0).astype(np.int64)), total(base), total(logs)],
                                                    [f.split()[0] for f in SCHEMA.split(", ")]))
        return pa.concat_arrays(parts)

    return (split.select("doc_id", "held_out", score("text").alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"))
