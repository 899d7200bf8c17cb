"""Token counts that follow edits: only the text around an edit is encoded again.

A text is cut into segments where white space follows another character.  No token of the vocabulary's split
pattern spans such a place and none depends on what lies behind it, so a text's count is the sum over its
segments.  A binary tree of sums over the segments finds an edit's place and takes up the changed counts.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.quality import BLANK, line_fault
from cinelens.llm.tokens import encoder

SEGMENT = 256
CUT = re.compile(r"\S(?=[ \n\t])")
OPENS = tuple(" \n\t")


def segments(text: str) -> list[str]:
    """The text in pieces of about SEGMENT characters, cut between a character and the white space after it."""
    out, at = [], 0
    while (found := CUT.search(text, at + SEGMENT - 1)) is not None:
        out.append(text[at: found.end()])
        at = found.end()
    return [*out, text[at:]]


class SegmentTree:
    """Segments of one text under a tree whose nodes hold the characters and tokens below them."""

    def __init__(self, parts: list[str], count, counts: list[int] | None = None):
        self.parts, self.count = parts, count
        self.width = 1 << (len(parts) - 1).bit_length()
        self.recounted = 0
        fill = [0] * (self.width - len(parts))
        self.chars = [0] * self.width + list(map(len, parts)) + fill
        self.tokens = [0] * self.width + (counts or list(map(count, parts))) + fill
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for values in (self.chars, self.tokens):
            values[node] = values[2 * node] + values[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place``, and where that segment starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(self, start: int, end: int, new: str = "") -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end`` and count the touched segments again.

        The region grows over a neighbour while its edge is no longer a place where the text may be cut.
        """
        low, at = self.find(start)
        high, _ = self.find(max(start, end - 1))
        text = "".join(self.parts[low: high + 1])
        text = text[: start - at] + new + text[end - at:]
        while low and not (text.startswith(OPENS) and self.parts[low - 1] and not self.parts[low - 1][-1].isspace()):
            low -= 1
            text = self.parts[low] + text
        while high + 1 < len(self.parts) and not (text and not text[-1].isspace() and self.parts[high + 1].startswith(OPENS)):
            high += 1
            text += self.parts[high]
        self.recounted += len(text)
        for k in range(low, high + 1):
            self.parts[k] = text if k == low else ""
            self.chars[self.width + k] = len(self.parts[k])
            self.tokens[self.width + k] = self.count(self.parts[k]) if k == low else 0
        first, last = (self.width + low) // 2, (self.width + high) // 2
        while first:
            for node in range(first, last + 1):
                self._sum(node)
            first, last = first // 2, last // 2

    @property
    def total(self) -> int:
        return self.tokens[1] if self.width > 1 else self.tokens[-1]


EDITS = "array<struct<start: long, stop: long, text: string>>"
TREE = "struct<parts: array<string>, tokens: array<long>>"


def token_tree(text: Column | str, tokenizer_dir: str | None = None) -> Column:
    """The segments of a text column and their token counts, to be kept for later edits; a null text is empty."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        ids = encoder(folder).ids
        parts = [segments(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(parts, pa.list_(pa.string())),
                                           pa.array([[len(ids(p)) for p in each] for each in parts], pa.list_(pa.int64()))], ["parts", "tokens"])

    return build(text)


def edited(tree: Column | str, edits: Column | str, tokenizer_dir: str | None = None) -> Column:
    """A kept tree after edits, its new total, and how many characters were encoded again.

    Edits have places in the text before all of them and do not overlap; null edits leave the tree as it is.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf(f"tree {TREE}, n_tokens long, n_recounted long")
    def apply(trees: pa.Array, changes: pa.Array) -> pa.Array:
        ids, rows = encoder(folder).ids, []
        for kept, wanted in zip(trees.to_pylist(), changes.to_pylist(), strict=True):
            if wanted:
                tree = SegmentTree(kept["parts"], lambda part: len(ids(part)), kept["tokens"])
                for edit in sorted(wanted, key=lambda e: -e["start"]):
                    tree.replace(edit["start"], edit["stop"], edit["text"] or "")
                kept = {"parts": tree.parts, "tokens": tree.tokens[tree.width: tree.width + len(tree.parts)]}
            rows.append({"tree": kept, "n_tokens": sum(kept["tokens"]), "n_recounted": tree.recounted if wanted else 0})
        kind = pa.struct([("parts", pa.list_(pa.string())), ("tokens", pa.list_(pa.int64()))])
        return pa.array(rows, pa.struct([("tree", kind), ("n_tokens", pa.int64()), ("n_recounted", pa.int64())]))

    return apply(tree, edits)


def failed_line_edits(text: Column | str) -> Column:
    """Edits that delete the lines which the document cleaning rejects, and leave what it keeps.

    Up to the first kept line a line goes with the break after it, later ones with the break before.
    """

    @F.arrow_udf(EDITS)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            at, edits, kept = 0, [], False
            text = value.as_py() or ""
            for line in text.split("\n"):
                if line.strip(BLANK) and line_fault(line):
                    edits.append({"start": at - kept, "stop": min(len(text), at - kept + len(line) + 1), "text": ""})
                else:
                    kept = True
                at += len(line) + 1
            rows.append(edits)
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("text", pa.string())])))

    return find(text)


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: its tokens as written, the lines that cleaning deletes, and its tokens after that."""
    kept = docs.select("doc_id", token_tree("text", tokenizer_dir).alias("tree"), failed_line_edits("text").alias("edits"))
    return (kept.select("doc_id", F.expr("aggregate(tree.tokens, 0L, (a, b) -> a + b)").alias("n_tokens"), F.size("edits").alias("n_edits"),
                        edited("tree", "edits", tokenizer_dir).alias("after"))
            .select("doc_id", "n_tokens", "n_edits", F.col("after.n_tokens").alias("n_tokens_after"), "after.n_recounted"))
