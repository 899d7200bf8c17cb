"""Line-first document cleaning: drop lines that are not prose, then documents that lose too much text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import new_name
from cinelens.llm.words import buffers, slices, sums, white, windows, word_hashes

#: Characters that mark markup, prices and decoration rather than prose.
SYMBOLS = "#*$%&|<>"
#: White space that makes no line of its own.
BLANK = " \t\n\r\x0b\x0c"
#: A prose line holds the end of a sentence: marks that a blank or the line's end follows, maybe behind closing quotes
#: and brackets, or full-width marks.
SENTENCE_END = re.compile(r"""[.!?…:;।॥؟۔։።។။]["'”’»)\]*_]*(?:\s|$)|[。！？｡：；]""")
#: Separators between the entries of a menu or breadcrumb line.
SEPARATORS = "|•·›»"
#: Phrases of page furniture; a line of which one makes up half of the words or more is boilerplate.
FURNITURE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
             "terms of service", "enable javascript", "click here", "read more", "sign up", "log in",
             "subscribe to", "share this", "skip to content", "back to top", "powered by")
FURNITURE_PHRASE = re.compile(rf"\b(?:{'|'.join(FURNITURE)})\b")

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, cleaned string")


def line_fault(line: str) -> str | None:
    """The first rule that a line breaks: navigation, symbols, shouting, boilerplate or punctuation."""
    words = line.split()
    n = len(words)
    if sum(map(line.count, SEPARATORS)) >= max(1, n // 8):
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > max(1, n // 5):
        return "symbols"
    if n >= 5 and 2 * line.count("!!") >= n:
        return "shouting"
    if 2 * sum(len(m[0].split()) for m in FURNITURE_PHRASE.finditer(line.lower())) >= n:
        return "boilerplate"
    if not SENTENCE_END.search(line):
        return "punctuation"
    return None


def clean_text(text: str, max_lost: float) -> tuple[int, int, int, bool, str]:
    """Lines with a word, repeats of an earlier line, failed lines, whether enough is left, and what is left."""
    n_lines = n_dup = n_failed = lost = total = 0
    seen: set[str] = set()
    kept: list[str] = []
    for line in text.split("\n"):
        if not line.strip(BLANK):
            kept.append(line)
            continue
        n_lines += 1
        total += len(line)
        n_dup += line in seen
        seen.add(line)
        if line_fault(line):
            n_failed += 1
            lost += len(line)
        else:
            kept.append(line)
    return n_lines, n_dup, n_failed, lost <= max_lost * total, "\n".join(kept) if n_failed else text


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words that lie in a run of ``size`` words found twice or more in that text."""
    runs, at = windows(hashes, first, size)
    owner = np.searchsorted(first, at, "right").astype(np.uint64)
    runs = runs + owner * np.uint64(0xD1342543DE82EF95)
    order = np.argsort(runs)
    equal = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    depth = np.zeros(len(hashes) + 1, np.int32)
    depth[at[again]] += 1
    depth[at[again] + size] -= 1
    return sums(np.cumsum(depth)[:-1] > 0, first)


def quality(text: Column | str, max_lost: float = 0.3, with_text: bool = False) -> Column:
    """Measures and verdict of a text column as one struct.

    ``base_failed`` marks texts under 10 words or with more than a fifth of their words in repeated
    five-word runs.  ``kept`` is false for these and for texts of which the line rules remove more than
    ``max_lost`` of the characters.  ``cleaned`` is the text without failed lines, or null unless
    ``with_text``.  A null text counts as empty: no words, failed, not kept.
    """

    @F.arrow_udf(SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for lo, hi in slices(texts):
            part = texts.slice(lo, hi - lo)
            data, bounds = buffers(part)
            hashes, first, _ = word_hashes(data, bounds)
            n_words = np.diff(first)
            letters = ~white(data) & ((data & 0xC0) != 0x80)
            marks = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))
            repeats = repeated_words(hashes, first)
            failed = (n_words < 10) | (100 * repeats > 20 * n_words)
            lines = [clean_text(x or "", max_lost) for x in part.to_pylist()]
            n_lines, n_dup, n_failed, enough, cleaned = map(list, zip(*lines, strict=True))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n_words), pa.array(sums(letters, bounds)), pa.array(sums(marks, bounds)),
                 pa.array(n_dup, pa.int64()), pa.array(repeats), pa.array(failed), pa.array(~failed & np.array(enough)),
                 pa.array(n_lines, pa.int64()), pa.array(n_failed, pa.int64()),
                 pa.array(cleaned if with_text else [None] * len(lines), pa.string())],
                [field.split()[0] for field in SCHEMA.split(", ")]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    # Not a pure function to the optimizer, which else evaluates it once for a filter on the verdict and once for the text.
    return measure.asNondeterministic()(text)


def judge_documents(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """One row per document with its measures and verdict (see :func:`quality`); other columns are dropped."""
    return docs.select("doc_id", quality("text", max_lost).alias("q")).select("doc_id", "q.*").drop("cleaned")


def keep_prose(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """The documents that pass, with failed lines removed from ``text``; all other columns stay as they are.

    ``n_chars``, where the table has it, follows the new text.
    """
    own = new_name(docs, "quality")
    judged = docs.select("*", quality("text", max_lost, True).alias(own)).where(F.col(own)["kept"])
    kept = judged.withColumn("text", F.col(own)["cleaned"]).drop(own)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept
