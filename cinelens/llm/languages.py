"""Language identification by cross-parsing: a text is read as phrases that occur in a language's reference text.

For each language, a suffix automaton of labelled text accepts every string that occurs in it.  A text is parsed
from left to right into the longest phrases that each automaton accepts.  Naming a phrase takes about the logarithm
of the reference's length, so phrases times this logarithm are the bits that the text costs in that language, and
the language in which it costs least wins.

Texts are compared as bytes: letters in lower case, and every run of other ASCII characters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.words import buffers, lower, slices

#: The model is fitted on at most this many labelled texts of each language, taken by a hash of their ids,
#: and on at most this many bytes of them.  An automaton has at most two states for each byte.
SAMPLE_TEXTS, SAMPLE_BYTES = 256, 1 << 16
UNKNOWN = "und"
#: Texts are parsed in pieces of this many bytes, side by side.
PIECE = 1024
SPACE = 32


def normalised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The compared bytes of texts that lie end to end, and their new bounds."""
    data = lower(data)
    data = np.where((data >= 128) | ((data - np.uint8(97)) < 26), data, np.uint8(SPACE))
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != SPACE) | (data[:-1] != SPACE)
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    return data[keep], np.append(0, np.cumsum(keep))[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of every state; state 0 is the start, and every path from it spells a string of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = state
            at = link[at]
        if at >= 0:
            reached = moves[at][c]
            if length[reached] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[reached]))
                length.append(length[at] + 1)
                link.append(link[reached])
                link[reached] = copy
                while at >= 0 and moves[at].get(c) == reached:
                    moves[at][c] = copy
                    at = link[at]
                reached = copy
            link[state] = reached
        last = state
    return moves


@dataclass
class Phrasebook:
    """The automata of all languages in flat arrays.

    A state with several moves has a row of them by symbol, others have their single move only; ``only`` tells its
    symbol, or MANY.  The moves hold state numbers, or -1.
    """

    MANY = 255

    languages: list[str]
    cost: np.ndarray
    symbols: np.ndarray
    only: np.ndarray
    row: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    @staticmethod
    def of(models: list) -> Phrasebook:
        """From rows of ``lang, size, state, byte, target``, the last three as packed arrays of all moves."""
        parts = [[np.frombuffer(m[name], kind) for name, kind in (("state", "<i4"), ("byte", "u1"), ("target", "<i4"))] for m in models]
        seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *(byte for _, byte, _ in parts)]))
        symbols = np.full(256, len(seen), np.uint8)
        symbols[seen] = np.arange(len(seen))
        only, row, moves, start, states, size = [], [], [], [], 0, 0
        for state, byte, target in parts:
            count = np.bincount(state, minlength=int(target.max(initial=0)) + 1)
            many = count != 1
            many[0] = True
            width = np.where(many, len(seen) + 1, 1)
            first = np.cumsum(width) - width
            table = np.full(width.sum(), -1, np.int32)
            table[first[state] + np.where(many[state], symbols[byte], 0)] = target + states
            single = np.full(len(count), Phrasebook.MANY, np.uint8)
            single[state[~many[state]]] = symbols[byte[~many[state]]]
            only.append(single)
            row.append(first + size)
            moves.append(table)
            start.append(states)
            states, size = states + len(count), size + len(table)
        join = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays]).astype(kind)
        return Phrasebook([m["lang"] for m in models], np.log2([m["size"] + 1.0 for m in models]), symbols, join(only, np.uint8),
                          join(row, np.int64), join(moves, np.int32), np.array(start, np.int32))

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many phrases each text takes in each language (texts x languages)."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[text] + nth * PIECE
        length = np.minimum(PIECE, bounds[text + 1] - begin)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        codes, start = self.symbols[data], self.start[:, None]
        state = np.repeat(start, len(text), 1)
        count = np.ones(state.shape, np.int64)
        for k in range(int(length.max(initial=0))):
            live = int(np.searchsorted(-length, -k))
            code, here = codes[begin[:live] + k], state[:, :live]
            single = self.only[here]
            many = single == self.MANY
            to = self.moves[self.row[here] + many * code]
            ended = (to < 0) | ~(many | (single == code))
            count[:, :live] += ended
            # A byte that no phrase starts with is a phrase by itself, and the next one starts anew.
            afresh = self.moves[self.row[start] + code]
            state[:, :live] = np.where(ended, np.where(afresh < 0, start, afresh), to)
        out = np.zeros((len(sizes), len(self.languages)), np.int64)
        np.add.at(out, text, count.T)
        return out


def fit(docs: DataFrame, learn: Column) -> Phrasebook:
    """The automata of every non-null ``lang`` among the rows that ``learn`` picks, each built in a task of its own."""
    has_words = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    rows = docs.where(learn & has_words).select("lang", "doc_id", F.xxhash64("doc_id").alias("place"))
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS).select("doc_id").distinct()
    # At most SAMPLE_TEXTS ids of each language.
    sample = docs.where(learn & has_words).join(F.broadcast(chosen), "doc_id", "left_semi")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        data, _ = normalised(*buffers(pa.array([" ".join(table["text"].to_pylist())])))
        moves = suffix_automaton(data[:SAMPLE_BYTES].tobytes())
        sizes = [len(m) for m in moves]
        packed = [np.repeat(np.arange(len(moves)), sizes).astype("<i4"), np.array([c for m in moves for c in m], "u1"),
                  np.array([t for m in moves for t in m.values()], "<i4")]
        return pa.table({"lang": table["lang"][:1], "size": pa.array([min(len(data), SAMPLE_BYTES)])}
                        | {name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("state", "byte", "target"), packed)})

    models = (sample.select("lang", F.substring("text", 1, SAMPLE_BYTES).alias("text"), F.xxhash64("doc_id").alias("place"))
              .groupBy("lang").applyInArrow(build, "lang string, size long, state binary, byte binary, target binary"))
    return Phrasebook.of(sorted(models.collect(), key=lambda m: m["lang"]))


def predict(docs: DataFrame, learn: Column, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document with ``lang_pred`` and ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``learn`` picks the rows to learn from, and only these rows'
    languages are read.  The score is the winner's share when each language weighs 2 to the power of minus its bits.
    A text that is null or has no letter, and every text if no language was learned, is ``und`` with score 0.
    Equal costs go to the language that comes first by name.  Other columns are ignored.
    """
    book = docs.sparkSession.sparkContext.broadcast(fit(docs, learn))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = book.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for at, to in slices(batch.column("text")):
                part = batch.slice(at, to - at)
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
                if len(names) > 1:
                    bits = model.phrases(*normalised(*buffers(part.column("text")))) * model.cost
                    least = bits.min(1)
                    best, score = np.where(known, bits.argmin(1), best), np.where(known, 1 / np.exp2(least[:, None] - bits).sum(1), 0.0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(read, f"{kept}, lang_pred string, score double")
