"""Tokenizer alignment, language identification and hard negatives against brute force, on small invented rows."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelens.llm import alignment, hard_negatives, languages
from cinelens.llm.tokens import byte_values

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def tokens_and_bytes(text):
    """Both tokenizers' ids with their bytes, straight from the libraries."""
    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    values = byte_values()
    left = a.encode(" " + text, add_special_tokens=False)
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
    return ([(i, bytes(values[c] for c in t)) for i, t in zip(left.ids, left.tokens)],
            [(i, piece(b.id_to_piece(i))) for i in b.encode(text)])


def aligned_groups(text):
    """Groups of ids between shared byte ends, by walking along all bytes."""
    sides = tokens_and_bytes(text) if text else ([], [])
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    out, open_ = [], ([], [])
    ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), (i for i, _ in side))) for side in sides]
    for at in range(1, len((" " + text).encode()) + 1):
        for side in (0, 1):
            if at in ends[side]:
                open_[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            out.append(open_)
            open_ = ([], [])
    return out


@needs_vocabulary
def test_alignment_matches_a_walk_along_the_bytes(spark):
    r = random.Random(3)
    noise = lambda n: "".join(r.choice(["a", "the ", "é", "漢字", "  ", "\n", "ing", "7", "!", "\t", "🙂", "tion", "▁"]) for _ in range(n))
    texts = [None, "", " ", "\x00", "a <|endoftext|> b </s> c", "x" * 3000, "same words", "same words", *(noise(r.randint(1, 60)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row long")
    cut = [aligned_groups(t) for t in texts]
    links = [[(a, b) for ca, cb in groups for a in ca for b in cb] for groups in cut]
    count = collections.Counter(pair for one in links for pair in set(one))
    top = collections.defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    text = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    want = [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(one), sum(count[p] == top[p[0]] for p in one), sum(count[p] for p in one),
             hashlib.sha256(text(g).encode()).hexdigest() if g else "") for i, (g, one) in enumerate(zip(cut, links))]
    assert [tuple(row) for row in alignment.alignment_scores(docs).orderBy("doc_id").collect()] == want
    assert alignment.alignment_scores(docs.limit(0)).count() == 0


def test_links_of_large_groups_are_counted_in_parts(monkeypatch):
    r = np.random.default_rng(1)
    a, b = r.integers(0, 9, 300), r.integers(0, 9, 280)
    a_ends, b_ends = np.array([3, 4, 104, 300]), np.array([2, 9, 80, 280])
    whole = alignment.linked_pairs(a, b, a_ends, b_ends)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    parts = alignment.linked_pairs(a, b, a_ends, b_ends)
    want = collections.Counter((int(x) << 32) + int(y) for i, j, k, m in ((0, 3, 0, 2), (3, 4, 2, 9), (4, 104, 9, 80), (104, 300, 80, 280)) for x in a[i:j] for y in b[k:m])
    for keys, counts in (whole, parts):
        assert dict(zip(keys.tolist(), counts.tolist())) == want


@needs_vocabulary
def test_pair_counts_can_be_joined_by_a_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "one")], "doc_id long, text string")
    small = sorted(alignment.alignment_scores(docs).collect())
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(alignment.alignment_scores(docs).collect()) == small


def test_suffix_automaton_accepts_the_strings_of_its_text():
    r = random.Random(2)
    for _ in range(30):
        text = bytes(r.choice(b"abc") for _ in range(r.randint(0, 25)))
        moves = languages.suffix_automaton(text)
        found, open_ = {b""}, [(b"", 0)]
        while open_:
            string, state = open_.pop()
            for c, to in moves[state].items():
                found.add(string + bytes([c]))
                open_.append((string + bytes([c]), to))
        assert found == {text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)}


def invented_language(seed):
    """Texts of an invented language: words from a small stock of its own syllables."""
    r = random.Random(seed)
    stock = ["".join(r.choice("bcdfglmnprstv") + r.choice("aeiouéü") for _ in range(r.randint(1, 3))) for _ in range(150)]
    return lambda n: " ".join(r.choice(stock) for _ in range(n))


def test_phrases_match_longest_matches_found_by_search(spark, monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 40)
    speak = [invented_language(k) for k in range(3)]
    docs = spark.createDataFrame([(k, speak[k % 3](30), f"l{k % 3}") for k in range(9)], "doc_id long, text string, lang string")
    book = languages.fit(docs, F.lit(True))
    place = {r.doc_id: r.place for r in docs.select("doc_id", F.xxhash64("doc_id").alias("place")).collect()}
    plain = lambda text: languages.normalised(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0].tobytes()
    reference = [plain(" ".join(r.text for r in sorted(docs.where(F.col("lang") == lang).collect(), key=lambda r: place[r.doc_id]))) for lang in book.languages]
    texts = [speak[0](12) + " WXYZ-ß 12", speak[1](40), "", "q"]
    data = [plain(t) for t in texts]
    found = book.phrases(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for text, row in zip(data, found):
        for known, n in zip(reference, row):
            phrases = 0
            for piece in (text[k: k + 40] for k in range(0, len(text), 40)):
                at, phrases = 0, phrases + 1
                while True:
                    end = at
                    while end < len(piece) and piece[at: end + 1] in known:
                        end += 1
                    if end == len(piece):
                        break
                    phrases += 1
                    at = end if end > at else end + 1
            # A byte outside the reference is a phrase by itself; a phrase that it ends costs no second one.
            assert abs(int(n) - phrases) <= sum(bytes([c]) not in known for c in text)


def test_languages_of_held_out_texts(spark):
    speak = {lang: invented_language(k) for k, lang in enumerate(("aa", "bb", "cc"))}
    rows = [(k, speak[lang](random.Random(k).randint(4, 80)), lang, k % 3 == 1) for k, lang in enumerate(random.Random(5).choices(list(speak), [8, 1, 3], k=400))]
    odd = [(1000, None, "aa", True), (1001, "", "aa", False), (1002, "12 --- !", "bb", False), (None, speak["aa"](30), None, False), (1, rows[1][1], "aa", True)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, has_letter boolean").withColumnRenamed("has_letter", "fold")
    found = languages.predict(docs, ~F.col("fold"), ["doc_id", "lang"]).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == r.lang for r in found if r.doc_id is not None and r.doc_id < 1000) >= 395
    assert {r.lang_pred for r in found if r.doc_id is not None and r.doc_id >= 1000} == {"und"}
    assert {r.lang_pred for r in languages.predict(docs, F.lit(False), ["doc_id"]).collect()} == {"und"}
    assert languages.predict(docs.limit(0), F.lit(True), ["doc_id"]).count() == 0


def hard_negatives_by_search(rows, is_anchor, positives=5, negatives=3):
    """The same by scoring all pairs."""
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
               if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, (label, v) in vectors.items():
        if not is_anchor(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, (other, w) in vectors.items() if j != i)
        for s, j, _ in [x for x in scores if x[2]][:positives]:
            fits = [x for x in scores if not x[2] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(i, j, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("cell_bytes", [64 << 20, 4000])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(hard_negatives, "CELL_BYTES", cell_bytes)
    r = np.random.default_rng(6)
    centres = r.normal(size=(6, 20))
    rows = [(i, int(r.integers(0, 4)), (centres[r.integers(0, 6)] + r.normal(size=20) * 0.4).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[7][2]) for i in range(40)]  # copies of one vector: ties
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [float("nan")] * 20), (403, 1, [None] + rows[0][2][1:]), (404, 2, []), (405, 2, [1.0, 2.0]),
             (406, 1, [float("inf")] * 20), rows[5], rows[50]]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, cell string")
    found = sorted(tuple(x) for x in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect())
    assert found == hard_negatives_by_search(rows, lambda i: i % 5 == 0) and len(found) > 300
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_exact_floating_point():
    a = np.array([[2.0**40, 1.0, 2.0**62]]), np.array([[2.0**20, 1.0, 0.0]])
    assert hard_negatives.exact_scores(*a).tolist() == [2**60 + 1]
    assert hard_negatives.exact_scores(a[0], a[0]).tolist() == [2**63 - 1]
