"""Packing of tokenized documents into fixed-length training sequences with little padding.

Lengths are packed by linear grouping: the large ones are split into groups of equal size and rounded up to
their group's largest, a linear program over the few rounded lengths finds how many sequences of each
combination to open, actual documents replace the rounded lengths, and the small ones fill the remaining
space best-fit.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import written
from cinelens.llm.tokens import encoder

CAPACITY = 2048
END_ID = 0
GROUPS = 32
#: Lengths over this share of the capacity are large.
LARGE = 1 / 3
#: Pieces that one task packs on its own; each costs at most a few sequences over packing all together.
SHARD = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within the capacity that has the greatest total value (an unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gain = best[room - sizes[fits]] + values[fits]
        k = int(np.argmax(gain))
        if gain[k] > best[room - 1] + 1e-12:
            best[room], last[room] = gain[k], fits[k]
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to open each combination of sizes: the linear program of least sequences, rounded down.

    Columns are generated one by one: the dual prices of the current basis value the sizes, and the most
    valuable combination enters while it is worth more than one sequence.
    """
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(20 * len(sizes)):
        value, column = best_configuration(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        amount, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    amount = np.linalg.solve(basis, demand)
    return [(int(n + 1e-9), basis[:, k].astype(int)) for k, n in enumerate(amount) if n >= 1 - 1e-9]


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``capacity``).

    Each combination's smallest place is left to best fit, which closes the gap that rounding up leaves.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []
    large = order[(lengths[order] > capacity * LARGE) & (lengths[order] < capacity)]
    placed = np.zeros(len(lengths), bool)
    if len(large):
        groups = np.array_split(large, min(GROUPS, math.ceil(len(large) / 4)))
        sizes = np.array([lengths[g[0]] for g in groups])
        queues = [iter(g.tolist()) for g in groups]
        for times, counts in configurations(sizes, np.array([len(g) for g in groups], float), capacity):
            for _ in range(times):
                at = 0
                for g in np.repeat(np.arange(len(sizes)), counts)[:-1]:
                    if (item := next(queues[g], None)) is not None:
                        sequence[item], offset[item], placed[item] = len(rooms), at, True
                        at += int(lengths[item])
                rooms.append(capacity - at)
    # Best fit for the rest, largest first: bit r of ``free`` tells that a sequence with r tokens of room is open.
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for number, room in enumerate(rooms):
        open_at[room].append(number)
        free |= 1 << room
    for item in order[~placed[order]].tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_at[room].pop()
            if not open_at[room]:
                free &= ~(1 << room)
        else:
            number, room = len(rooms), capacity
            rooms.append(room)
        sequence[item], offset[item] = number, capacity - room
        open_at[room - length].append(number)
        free |= 1 << (room - length)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The documents' tokens, an end token after each, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece may be shorter, the others are full.  A null text is
    empty and gives a piece with the end token alone.  ``ids`` holds the tokens if ``with_ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.array(text.as_py() or "", END_ID, marks=True)
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    part = ids[max(0, end - capacity) if piece else 0: end]
                    rows.append((doc, piece, end - len(part), len(part), zlib.crc32(part), *([part] if with_ids else [])))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                columns = [*zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in that sequence, gapless from 0.

    The pieces are dealt evenly to tasks of about SHARD pieces, each of which packs its own sequences.
    """
    pieces = written(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity, with_ids), "packing")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        numbers, offsets = pack(np.concatenate([b.column("length").to_numpy() for b in held]), capacity)
        numbers += TaskContext.get().partitionId() << 36
        at = 0
        for batch in held:
            here = slice(at, at := at + batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers[here]), pa.array(offsets[here])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    shards = max(1, math.ceil(pieces.count() / SHARD))
    return pieces.repartition(shards).mapInArrow(place, f"{PIECES}{', ids array<int>' * with_ids}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of documents packed ``with_ids``: one row of token ids each."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
