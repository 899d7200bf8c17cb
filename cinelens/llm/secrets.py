"""Secrets in texts: fixed credential patterns, and values in credential contexts that are hard to guess."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order that breaks ties of their start.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = r"(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|login|auth|bearer|secret|token|api[_ -]?key|private[_ -]?key)"
#: A word that announces a credential, up to three joining marks or words, and where the value starts.  What
#: follows the word is only looked at, so a second such word behind it announces its own value.
#: The word may be part of a name such as DB_PASS or client_secret_key.
CONTEXT = re.compile(rf"""(?<![A-Za-z0-9])(?:{WORD}(?:[_-][a-z]+){{0,3}}|authorization["']?\s*[:=]\s*["']?(?:basic|token))(?![A-Za-z0-9_])"""
                     r"""(?=(?:["'`\s:=>,-]+|\s+(?:is|was|to)\s+){1,3}([^\s"'`<>]{6}|(?<=["'])[^"'`<>\n]{6}))""", re.I | re.A)
LABEL = re.compile(WORD, re.I | re.A)
VALUE = re.compile(r"""[^\s"'`<>]+""", re.A)
#: A value in quotes after a colon or equals sign runs to the closing quote, blanks included.
QUOTED = re.compile(r"""(?<=[:=])\s*(["'])(?P<value>[^"'`<>\n]{6,64})\1""")
#: A link is no secret unless it holds a password.
LINK = re.compile(r"[a-z][a-z0-9+.-]*://(?![^/\s@]*:[^/\s@]+@)", re.I)

KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("4@310$57!", "aaeiossti")
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?[01]?\d[-/.]?[0-3]?\d|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)$")
LONGEST_WORD = 24
#: Characters of a value that are judged at once; a value is at least as hard to guess as any part of it.
PIECE = 128


@lru_cache(maxsize=2)
def word_ranks(tokenizer_dir: str) -> dict[str, int]:
    """Words by how common they are: the letter-only entries of a vocabulary built by frequency, in its order."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    ranks: dict[str, int] = {}
    for piece in sorted(vocabulary, key=vocabulary.get):
        word = piece.lstrip("Ġ").lower()
        if len(word) > 2 and word.isalpha():
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


def _walks() -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for r, row in enumerate(KEY_ROWS):
        for c, key in enumerate(row):
            near[key] = {other[d] for other, shift in ((row, (-1, 0, 1)), *((x, (-1, 0, 1)) for x in KEY_ROWS[max(0, r - 1): r + 2]))
                         for s in shift if 0 <= (d := c + s) < len(other)}
    return near


NEAR = _walks()


def brute_cost(part: str) -> float:
    """log10 of the strings over the character classes that ``part`` uses."""
    size = 10 * any(c.isdigit() for c in part) + 26 * any(c.islower() for c in part) + 26 * any(c.isupper() for c in part)
    size += 33 * any(not c.isalnum() for c in part)
    return len(part) * math.log10(max(size, 10))


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that an attacker needs who combines words, dates, repeats, keyboard walks and brute force.

    ``best[j]`` is the cheapest segmentation of the first ``j`` characters; every segment adds the cost of
    choosing where it ends.  ``brute`` is the cheapest one that ends in a brute-force segment.  The work grows
    linearly with the value: a repeat is followed to its end only from where it starts.
    """
    n, low = len(value), value.lower()
    plain = low.translate(LEET)
    best = [0.0] + [math.inf] * n
    join = math.log10(2)
    per_char, brute = brute_cost(value) / max(n, 1), math.inf
    for i in range(n):
        here = best[i] + (join if i else 0)
        walk = i + 1
        while walk < min(n, i + LONGEST_WORD) and low[walk] in NEAR.get(low[walk - 1], ()):
            walk += 1
        brute = min(brute, here) + per_char
        best[i + 1] = min(best[i + 1], brute)
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            part = low[i:j]
            rank, cost = ranks.get(part), 0.0
            if rank is None:
                rank, cost = ranks.get(plain[i:j]), 0.5
            if rank is not None:
                cost += math.log10(rank + 1) + 0.3 * (value[i:j] != part)
                best[j] = min(best[j], here + cost)
            if j - i <= 10 and DATE.match(part):
                best[j] = min(best[j], here + math.log10(365 * 120))
            if j <= walk:
                best[j] = min(best[j], here + math.log10(50 * (j - i) * 4))
        for size in range(1, min(8, (n - i) // 2) + 1):
            same, unit = i + size, value[i: i + size]
            stop = i + PIECE if i >= size and value.startswith(unit, i - size) else n
            while same < stop and value.startswith(unit, same):
                same += size
                best[same] = min(best[same], here + brute_cost(unit) + math.log10((same - i) // size))
    return best[n]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Assigned credentials (value of 6 or more characters), access key ids, and long hexadecimal strings."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def hard_to_guess(value: str, ranks: dict[str, int], min_cost: float) -> bool:
    """Whether the value, or already a piece of it, costs at least ``min_cost``."""
    pieces = range(0, len(value), PIECE) if len(value) > PIECE else ()
    return any(guess_cost(value[k: k + PIECE], ranks) >= min_cost for k in pieces) or guess_cost(value, ranks) >= min_cost


def guess_spans(text: str, known: list[tuple[int, int, str]], ranks: dict[str, int], min_cost: float) -> list[tuple[int, int, str]]:
    """Whole values of credentials that cost at least ``min_cost`` and are not inside a known span."""
    found, reached = [], 0
    quoted = {m.start("value"): m.end("value") for m in QUOTED.finditer(text)} if '"' in text or "'" in text else {}
    for start in sorted({m.start(1) for m in CONTEXT.finditer(text)} | {m.start(2) for m in ASSIGN.finditer(text)}):
        if start < reached:
            continue
        reached = quoted.get(start) or VALUE.match(text, start).end()
        value = text[start:reached].rstrip(".,;:!?)]}")
        end = start + len(value)
        if len(value) < 6 or LABEL.fullmatch(value) or LINK.match(value) or any(s <= start and end <= e for s, e, _ in known):
            continue
        if hard_to_guess(value, ranks, min_cost):
            found.append((start, end, "guess"))
    return found


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping spans replaced by one mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


SCHEMA = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string, redacted string"


def secrets(text: Column | str, tokenizer_dir: str | None = None, min_cost: float = 9.0, with_text: bool = False) -> Column:
    """Secrets of a text column as one struct; a null text counts as empty.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start; ``base_sha256`` digests that
    list without the guessed values.  ``min_cost`` is the log10 of guesses from which a value after a
    credential word counts as a secret.  ``redacted`` is the text with secrets masked, or null unless ``with_text``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf(SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        ranks, rows = word_ranks(folder), []
        for value in texts:
            text = value.as_py() or ""
            base = base_spans(text)
            spans = sorted(base + guess_spans(text, base, ranks, min_cost), key=lambda s: (s[0], KINDS.index(s[2])))
            kinds = [s[2] for s in spans]
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans),
                         redact(text, spans) if with_text else None))
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.int64()] * 4 + [pa.string()] * 3
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return scan(text)


def scan_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document with its secrets (see :func:`secrets`); other columns are dropped."""
    return docs.select("doc_id", secrets("text", tokenizer_dir).alias("s")).select("doc_id", "s.*").drop("redacted")


def mask_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with their secrets masked in ``text``; all other columns stay, ``n_chars`` follows the text.

    A null text stays null.
    """
    masked = docs.withColumn("text", F.when(F.col("text").isNotNull(), secrets("text", tokenizer_dir, with_text=True)["redacted"]))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
