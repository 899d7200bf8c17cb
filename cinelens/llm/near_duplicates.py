"""Near-duplicate documents by min-hashing of word shingles.

Each text's five-word shingles, weighted by how often they occur, run through ProbMinHash: every shingle is a
Poisson process whose rate is its weight, each arrival falls on a random register, and a register keeps the
shingle that came first.  A text stops drawing arrivals once they come later than all of its registers.  Two
texts agree on a register with the probability Jaccard similarity of their weighted shingles.  Texts that agree
on a whole band of registers are compared by signature, and likely pairs are verified on the exact shingle sets.
Because sets are what is verified, a text with repeated shingles is also signed with all weights 1.

Large groups are first linked through their centres.  Whatever that leaves out is compared afterwards: rows of one
band value that are still in different classes meet in cells of bounded size, so no likely pair goes unverified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cinelens.llm.components import components
from cinelens.llm.storage import new_name, written
from cinelens.llm.words import buffers, lower, mix, slices, windows, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: 16 bands of 4 registers miss a pair of similarity 0.8 about twice in 10,000.
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
#: Share of equal registers from which a pair is verified, three deviations under the similarity wanted.
LIKELY = 0.64
#: Rows of one band value that are compared with each other at once.
BLOCK_ROWS = 4096
#: Earlier groups that a leader of one band value is paired with at first, by likeness and again by size.
NEAREST = 8
#: Leaders of the largest groups that a block of one band value passes on to the next block.
CENTRES = 64
#: Rows on each side of a cell in which different classes of one band value are compared.
CELL = 2048
#: Memory of a worker for the shingle sets of texts that it compared lately.
SET_BYTES = 32 << 20
#: Tasks that share the rows of one band value when its classes are looked up.
SALTS = 16


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, weight) of the distinct shingles of each text; a text under five words is one shingle."""
    words, first, _ = word_hashes(lower(data), bounds)
    runs, at = windows(words, first, SHINGLE)
    text = np.searchsorted(first, at, "right") - 1
    n = np.diff(first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            more = n[short] > k
            whole[more] = mix(whole[more] + words[first[short][more] + k] + np.uint64(1))
        runs, text = np.concatenate([runs, whole]), np.concatenate([text, short])
    own = runs + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    order = np.argsort(own)
    head = np.flatnonzero(np.concatenate([[True], own[order][1:] != own[order][:-1]])) if len(own) else np.zeros(0, np.int64)
    weight = np.diff(np.concatenate([head, [len(own)]]))
    return runs[order[head]], text[order[head]], weight


def signatures(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The ProbMinHash registers of each text: the shingle whose arrival came first; 0 in a text without any."""
    first = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, np.uint64)
    time = np.zeros(len(hashes))
    draw = 0
    while len(hashes):
        draw += 1
        dice = mix(hashes + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log1p(-(dice >> np.uint64(11)).astype(float) / (1 << 53)) / weight
        place = text * REGISTERS + (dice & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = hashes[won]
        latest = first.reshape(n_texts, REGISTERS).max(axis=1)
        going = time < latest[text]
        hashes, text, weight, time = hashes[going], text[going], weight[going], time[going]
    return winner.reshape(n_texts, REGISTERS)


def text_key(text: Column | str = "text") -> Column:
    """A 128-bit key of the text; equal texts are one node of the search, and a null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("key")


def _signed(keys: pa.Array, registers: np.ndarray, some: np.ndarray, weighted: bool) -> pa.RecordBatch:
    """The keys, band values and digests of the texts in ``some``."""
    bands = np.zeros((len(keys), BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands + registers[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
    digest = np.ascontiguousarray(registers.astype(np.uint8)).view(f"V{REGISTERS}").ravel()
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(np.full(len(keys), weighted)),
         pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
         pa.array([x.tobytes() for x in digest], pa.binary())], ["key", "weighted", "bands", "digest"]).filter(pa.array(some))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            part = batch.slice(lo, hi - lo)
            data, bounds = buffers(part.column("text"))
            hashes, text, weight = shingles(data, bounds)
            some = np.bincount(text, minlength=hi - lo) > 0
            yield _signed(part.column("key"), signatures(hashes, text, np.ones_like(weight), hi - lo), some, False)
            again = np.bincount(text[weight > 1], minlength=hi - lo) > 0
            own = again[text]
            if own.any():
                yield _signed(part.column("key"), signatures(hashes[own], text[own], weight[own], hi - lo), again, True)


def _likely_pairs(digests: np.ndarray) -> tuple[list[tuple[int, int]], list[int]]:
    """Pairs of one band value's rows whose signatures agree enough to be verified, without forming all pairs.

    Rows lead in the order of how well they agree with the majority of each register, so the common original
    of a group of copies comes first.  A leader takes the rows that surely are its near copies, which then need
    not lead themselves, and is paired with the most similar rows of the NEAREST groups of earlier leaders, and
    with the leaders of the NEAREST largest groups that are like it: the original of many copies is among these,
    however many copies are about as similar.  Also returns the leaders of the largest groups.
    """
    if len(digests) == 2:
        return [(0, 1)] * bool((digests[0] == digests[1]).mean() >= LIKELY), [0, 1]
    found: list[tuple[int, int]] = []
    leaders, sizes = np.zeros(len(digests), np.int64), np.zeros(len(digests), np.int64)
    n_leaders = 0
    places = np.arange(REGISTERS)
    votes = np.bincount((digests + places * 256).ravel(), minlength=REGISTERS * 256).reshape(REGISTERS, 256)
    order = np.argsort(-(digests == votes.argmax(axis=1)).sum(axis=1), kind="stable")
    group = np.full(len(digests), -1)
    for leader in order:
        if group[leader] >= 0:
            continue
        equal = (digests == digests[leader]).sum(axis=1) / REGISTERS
        own = (group < 0) & (equal >= SIMILARITY + 0.1)
        group[own] = leader
        found += [(int(leader), k) for k in np.flatnonzero(own).tolist() if k != leader]
        earlier = np.flatnonzero(equal[leaders[:n_leaders]] >= LIKELY)
        found += [(int(leader), k) for k in leaders[earlier[np.argsort(-sizes[earlier], kind="stable")[:NEAREST]]].tolist()]
        leaders[n_leaders], sizes[n_leaders] = leader, own.sum()
        n_leaders += 1
        near = np.flatnonzero((equal >= LIKELY) & (group >= 0) & (group != leader))
        taken: dict[int, int] = {}
        for k in near[np.argsort(-equal[near], kind="stable")].tolist():
            if taken.setdefault(group[k], 0) < 2:
                taken[group[k]] += 1
                found.append((int(leader), k))
            if len(taken) == NEAREST:
                break
    return found, leaders[np.argsort(-sizes[:n_leaders], kind="stable")[:CENTRES]].tolist()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs (``a``, ``b``) of rows (band, digest, key) that come sorted by band; runs over a batch's end are carried on.

    A long run is compared block by block, each block together with the centres of the earlier ones.  Rows of runs
    that this may not settle come out again, without a ``b``: runs with several leaders, and the first and last run of
    each table, which other tables or tasks may hold the rest of.
    """
    held: pa.Table | None = None

    def pairs(table: pa.Table, whole: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
        band = table.column("band").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(band[1:] != band[:-1]) + 1, [len(band)]])
        if not whole:
            rest = int(starts[-2]) if len(band) - starts[-2] < BLOCK_ROWS else len(band)
            starts = starts[:-1] if rest < len(band) else starts
        else:
            rest = len(band)
        keys, digests = table.column("key"), table.column("digest")
        a, b, centres, unsettled = [], [], [], []
        for lo, hi in zip(starts[:-1], starts[1:], strict=True):
            centres = []
            for at in range(lo, hi, BLOCK_ROWS) if hi - lo > 1 else ():
                here = np.array([*centres, *range(at, min(hi, at + BLOCK_ROWS))])
                rows = np.frombuffer(b"".join(digests.take(pa.array(here)).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                likely, leaders = _likely_pairs(rows)
                a += [here[x] for x, _ in likely]
                b += [here[y] for _, y in likely]
                centres = here[leaders].tolist()
            if lo == 0 or hi == starts[-1] or (hi - lo > 2 and len(centres) > 1):
                unsettled += range(lo, hi)
        first, second = pa.array([*a, *unsettled], pa.int64()), pa.array([*b, *[None] * len(unsettled)], pa.int64())
        again = pa.array([*[None] * len(a), *unsettled], pa.int64())
        found = pa.table({"a": keys.take(first), "b": keys.take(second), "band": table.column("band").take(again),
                          "digest": digests.take(again)}).combine_chunks()
        left = table.slice(rest) if whole or rest < len(band) else table.take(pa.array(centres, pa.int64()))
        return (found.to_batches()[0] if len(first) else None), left

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        found, held = pairs(held, False) if held.num_rows else (None, held)
        if found is not None:
            yield found
    if held is not None and held.num_rows:
        found, _ = pairs(held, True)
        if found is not None:
            yield found


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set of shingles beside its key."""
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            part = batch.slice(lo, hi - lo)
            hashes, text, _ = shingles(*buffers(part.column("text")))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=hi - lo))]).astype(np.int32)
            sets = pa.ListArray.from_arrays(bounds, hashes[np.argsort(text, kind="stable")].view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("key"), sets], ["key", "shingles"])


def _links_of_cells(threshold: float):
    """Links between classes within one cell; rows (cell, asks, key, digest, root, shingles) come sorted by cell.

    Rows that ask are compared with all rows of their cell that are in another class, first by signature and then by
    their shingle sets.  A link unites its two classes, so a cell passes on fewer links than it has classes.
    """

    def links(table: pa.Table) -> pa.RecordBatch:
        cell, asks = table.column("cell").to_numpy(), table.column("asks").to_numpy()
        group = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        digests = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sets = table.column("shingles").combine_chunks()
        size = pc.list_value_length(sets).to_numpy()
        known, member = np.unique(pc.list_flatten(sets).to_numpy(), return_inverse=True)
        first = np.cumsum(size) - size
        own = np.zeros(len(known), bool)
        starts = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
        a, b = [], []
        for lo, hi in zip(starts[:-1], starts[1:], strict=True):
            for row in lo + np.flatnonzero(asks[lo:hi]):
                equal = (digests[lo:hi] == digests[row]).sum(axis=1)
                near = lo + np.flatnonzero((equal >= LIKELY * REGISTERS) & (group[lo:hi] != group[row]))
                if not len(near):
                    continue
                mine = member[first[row]: first[row] + size[row]]
                own[mine] = True
                starts_at = np.cumsum(size[near]) - size[near]
                theirs = np.arange(size[near].sum()) + np.repeat(first[near] - starts_at, size[near])
                both = np.add.reduceat(own[member[theirs]], starts_at, dtype=np.int64)
                own[mine] = False
                linked = near[both / (size[row] + size[near] - both) >= threshold]
                classes, at = np.unique(group[linked], return_index=True)
                a += [row] * len(at)
                b += linked[at].tolist()
                if len(at):
                    group[lo:hi][np.isin(group[lo:hi], classes)] = group[row]
        keys = table.column("key")
        return pa.table({"a": keys.take(pa.array(a, pa.int64())), "b": keys.take(pa.array(b, pa.int64()))}).combine_chunks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            if held and cell[-1] == held[-1].column("cell")[-1].as_py():
                held.append(batch)
                continue
            cut = int(np.flatnonzero(cell == cell[-1])[0])
            yield from links(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches() if held or cut else ()
            held = [batch.slice(cut)]
        if held:
            yield from links(pa.Table.from_batches(held)).to_batches()

    return compare


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links_across(rows: DataFrame, roots: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between ``rows`` (band, digest, key) that share a band value but not their root.

    The largest class of a band value needs no comparison with itself, so only the other rows ask.  They and the rows
    asked are dealt to a grid of cells of about CELL by CELL rows, however many rows a band value has.  Pairs are
    verified inside the cells, as their number grows with the square of a group's size.
    """
    rooted = written(rows.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")), "near_duplicates")
    bands = (rooted.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
             .select("band", F.col("main.root").alias("main"), F.ceil(F.col("n") / CELL).alias("columns"),
                     F.ceil((F.col("n") - F.col("main.n")) / CELL).alias("lines"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    place = F.xxhash64("key")
    mixed = written(rooted.withColumn("salt", F.pmod(place, F.lit(SALTS)).cast("int")).join(bands, ["band", "salt"]), "near_duplicates")
    sets = (texts.join(mixed.select("key").distinct().hint("merge"), "key", "left_semi").dropDuplicates(["key"])
            .mapInArrow(_shingled, "key binary, shingles array<long>"))
    line, column = F.pmod(place, "lines"), F.pmod(place, "columns")
    own = ["key", "digest", "root"]
    asking = (mixed.where("root != main").select("band", *own, line.alias("line"), F.explode(F.expr("sequence(0, columns - 1)")).alias("column"))
              .select(F.xxhash64("band", "line", "column").alias("cell"), F.lit(True).alias("asks"), *own))
    asked = (mixed.select("band", *own, column.alias("column"), F.explode(F.expr("sequence(0, lines - 1)")).alias("line"))
             .select(F.xxhash64("band", "line", "column").alias("cell"), F.lit(False).alias("asks"), *own))
    return (asking.union(asked).join(sets.hint("merge"), "key").repartition("cell").sortWithinPartitions("cell")
            .select("cell", "asks", *own, "shingles").mapInArrow(_links_of_cells(threshold), "a binary, b binary"))


_sets: dict[str, np.ndarray] = {}
_room = SET_BYTES


def _shingle_set(text: str) -> np.ndarray:
    """The text's shingles; the worker keeps those of recent texts, since a text of a large group is in many pairs."""
    global _room
    if (found := _sets.get(text)) is None:
        found = shingles(*buffers(pa.array([text])))[0]
        size = found.nbytes + 4 * len(text)
        if size > _room:
            _sets.clear()
            _room = SET_BYTES
        if size <= _room:
            _sets[text] = found
            _room -= size
    return found


@F.arrow_udf(DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the two texts' sets of five-word shingles, ignoring ASCII case; 0 without words."""
    out = []
    for x, y in zip(a, b, strict=True):
        one, two = _shingle_set(x.as_py()), _shingle_set(y.as_py())
        both = len(np.intersect1d(one, two, assume_unique=True))
        out.append(both / max(1, len(one) + len(two) - both))
    return pa.array(out, pa.float64())


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose texts are similar enough."""
    # Merge joins at every size: the wanted keys and texts grow with the corpus, so none is ever broadcast.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().hint("merge")
    some = written(texts.join(wanted, "key", "left_semi").dropDuplicates(["key"]), "near_duplicates")
    compared = (pairs.join(some.toDF("a", "text_a").hint("merge"), "a").join(some.toDF("b", "text_b").hint("merge"), "b")
                .select("a", "b", similarity("text_a", "text_b").alias("jaccard")))
    return written(compared.where(F.col("jaccard") >= threshold).select("a", "b"), "near_duplicates")


def near_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The classes of different texts that are near copies: each text's key as ``node``, and the smallest one as ``root``.

    Groups of copies are linked through their centres, not as all pairs.  Likely pairs that this leaves in different
    classes are verified next.  Texts without near copies, and the roots themselves, have no row.
    """
    texts = docs.select(text_key(), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInArrow(_sign, "key binary, weighted boolean, bands array<long>, digest binary")
    unique = written(signed.groupBy("key", "weighted").agg(F.first("bands").alias("bands"), F.first("digest").alias("digest")), "near_duplicates")
    found = written(unique.select(F.explode("bands").alias("band"), "digest", "key")
                    .repartitionByRange("band", "digest").sortWithinPartitions("band", "digest")
                    .mapInArrow(_candidates, "a binary, b binary, band long, digest binary"), "near_duplicates")
    tried = written(_ordered(found.where("b IS NOT NULL")), "near_duplicates")
    unsettled = found.where("b IS NULL").select("band", "digest", F.col("a").alias("key")).distinct()
    links = _verified(tried, texts, threshold)
    roots = components(links)
    more = written(_links_across(unsettled, roots, texts, threshold), "near_duplicates")
    return roots if more.isEmpty() else components(links.union(more))


def duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``class_id``, the smallest doc_id among its copies and near copies, and ``class_size``.

    Copies of copies belong together.  Equal texts are always in one class, also empty ones; null texts count as empty.
    """
    roots = near_classes(docs, threshold)
    rows = (docs.select("doc_id", text_key()).join(roots.withColumnRenamed("node", "key"), "key", "left")
            .select("doc_id", F.coalesce("root", "key").alias("class")))
    classes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "class").select("doc_id", "class_id", "class_size")


def keep_one(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class of copies and near copies, all columns as they are; of equal texts, the smallest doc_id's."""
    roots = near_classes(docs, threshold)
    own = new_name(docs, "text_key")
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id"))
    one = docs.groupBy(text_key("text").alias(own)).agg(first.alias("row"))
    return one.join(roots.select(F.col("node").alias(own)), own, "left_anti").select("row.*")
