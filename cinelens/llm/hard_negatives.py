"""Hard negatives for contrastive training: other-label rows that score almost as well as an anchor's positives.

Vectors are cut into segments, and each segment's mean and deviation are kept.  For segments of n components, two
vectors' inner product lies within n * deviation * deviation of n * mean * mean, summed over the segments.
These bounds rule out most rows on long segments, more on shorter ones, and only the rest is scored exactly.

Anchors and rows are dealt to a grid of cells, each of a bounded size, in which a group of anchors meets a group of
rows; the best of every cell are then ranked per anchor.  Every anchor meets every row once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.storage import written

POSITIVES, NEGATIVES = 5, 3
#: A hard negative's score in percent of the positive's, from and to.
LOWEST, HIGHEST = 50, 95
#: Components are multiplied by this and rounded down, so scores are exact integers.
SCALE = 256
#: Components of a segment, from coarse to fine.
SEGMENTS = (16, 4, 2)
#: Bytes of vectors on each side of a cell.
CELL_BYTES = 64 << 20
ANCHORS_AT_ONCE, ROWS_AT_ONCE, PAIRS_AT_ONCE = 256, 4096, 1 << 16
WIDEST = np.iinfo(np.int64)

FOUND = "anchor_id long, band int, vec_id long, score long"


@dataclass
class Vectors:
    """One side of a cell, by ascending id; of rows with one id, the first by ``mark`` stays."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(table: pa.Table, labels: np.ndarray, width: int) -> tuple[Vectors, np.ndarray]:
        """The side, and the table row of each of its vectors; shorter vectors are followed by zeros."""
        ids = table["vec_id"].to_numpy()
        order = np.lexsort((table["mark"].to_numpy(), ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        values = np.zeros((len(ids), width))
        flat = pc.list_flatten(table["embedding"]).to_numpy().astype(float)
        values[np.arange(width) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]] = np.clip(np.floor(SCALE * flat), -2.0**62, 2.0**62)
        return Vectors(ids[order], labels[order], values[order]), order

    def part(self, start: int, stop: int) -> Vectors:
        return Vectors(self.ids[start:stop], self.labels[start:stop], self.values[start:stop])

    def summary(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of all segments, so weighted that their products add up to scores.

        The last deviation column covers rounding errors.
        """
        parts = self.values.reshape(len(self.ids), -1, size)
        norm = np.sqrt((self.values**2).sum(1, keepdims=True))
        return parts.mean(2) * math.sqrt(size), np.hstack([parts.std(2) * math.sqrt(size), 1e-5 * norm])


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b`` as integers; beyond 64 bits, the nearest that fits."""
    if len(a) and np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max()) >= 2**53:
        whole = (a.astype(np.int64).astype(object) * b.astype(np.int64).astype(object)).sum(1)
        return np.array([min(max(s, WIDEST.min), WIDEST.max) for s in whole], np.int64)
    return np.einsum("ij,ij->i", a, b).astype(np.int64)


def best_in_bands(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, ...]:
    """For each anchor and band of scores, its ``k`` best rows of the same label or of other labels.

    ``low`` and ``high`` hold the bands (anchors x bands, both ends included).  Returns anchor, band, row and
    score of each find.  Rows come by ascending id, so once a band is full, later rows must beat its last score.
    """
    bands = low.shape[1]
    levels = [(rows.summary(size), anchors.summary(size)) for size in SEGMENTS]
    who, which, score = np.zeros((3, 0), np.int64)
    need, at, step = low.copy(), 0, 64
    while at < len(rows.ids):
        here = slice(at, at + step)
        maybe = ((anchors.labels[:, None] == rows.labels[here]) == same) & (anchors.ids[:, None] != rows.ids[here])
        for (row_mean, row_gap), (mean, gap) in levels:
            left = np.flatnonzero(maybe.any(0))
            middle, width = mean @ row_mean[here][left].T, gap @ row_gap[here][left].T
            maybe[:, left] &= (middle + width >= need.min(1, keepdims=True)) & (middle - width <= high.max(1, keepdims=True))
        a, r = np.nonzero(maybe)
        r += at
        s = np.concatenate([np.zeros(0, np.int64), *(exact_scores(anchors.values[a[i: i + PAIRS_AT_ONCE]], rows.values[r[i: i + PAIRS_AT_ONCE]])
                                                     for i in range(0, len(a), PAIRS_AT_ONCE))])
        for band in range(bands):
            fits = np.flatnonzero((s >= need[a, band]) & (s <= high[a, band]))
            who, which, score = np.append(who, a[fits] * bands + band), np.append(which, r[fits]), np.append(score, s[fits])
        order = np.lexsort((which, ~score, who))
        place = np.arange(len(order)) - np.searchsorted(who[order], who[order])
        who, which, score, place = *(x[order[place < k]] for x in (who, which, score)), place[place < k]
        full = place == k - 1
        need.reshape(-1)[who[full]] = np.minimum(score[full], WIDEST.max - 1) + 1
        at, step = at + step, min(4 * step, ROWS_AT_ONCE)
    return who // bands, who % bands, which, score


def compare_cell(k: int, same: bool):
    """The work of one cell: its anchors against its rows."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            labels = pd.factorize(np.concatenate([left["label"].to_numpy(), right["label"].to_numpy()]))[0]
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (left, right))
            width = SEGMENTS[0] * max(1, math.ceil(width / SEGMENTS[0]))
            anchors, kept = Vectors.of(left, labels[: left.num_rows], width)
            rows, _ = Vectors.of(right, labels[left.num_rows:], width)
            low, high = (np.array(left[name].to_pylist(), np.int64)[kept] for name in ("low", "high"))
            for start in range(0, len(kept), ANCHORS_AT_ONCE):
                stop = start + ANCHORS_AT_ONCE
                a, band, row, score = best_in_bands(anchors.part(start, stop), rows, low[start:stop], high[start:stop], k, same)
                found.append((anchors.ids[start + a], band.astype(np.int32), rows.ids[row], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["anchor_id", "band", "vec_id", "score"])

    return run


def search(anchors: DataFrame, rows: DataFrame, k: int, same: bool, grid: tuple[int, int]) -> DataFrame:
    """``anchor_id, band, vec_id, score, rank``: the ``k`` best rows of each anchor and band, ties by smaller id."""
    across, down = grid
    deal = lambda groups: F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = anchors.withColumn("_row", every(down)).withColumn("cell", deal(across) * down + F.col("_row")).drop("_row")
    right = rows.withColumn("_column", every(across)).withColumn("cell", F.col("_column") * down + deal(down)).drop("_column")
    deal_out = lambda side: side.repartition(across * down, "cell").groupBy("cell")
    left = left.toDF(*left.columns)  # columns of its own, as both sides come from one table
    found = deal_out(left).cogroup(deal_out(right)).applyInArrow(compare_cell(k, same), FOUND)
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Each anchor's hard negatives for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors by these.  An anchor's
    positives are its best-scoring other rows of the same label.  Its negatives for a positive are the best rows
    of other labels whose score is LOWEST to HIGHEST percent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.  Of rows that
    share an id, one stays.  A shorter vector counts as followed by zeros.  Other columns are ignored.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), "label", "embedding", F.xxhash64("label", "embedding").alias("mark")))
    anchors = rows.where(is_anchor)
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if(is_anchor), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    cells = lambda count: math.ceil(max(1, count) * max(1, width) * 8 / CELL_BYTES)
    grid = cells(n_anchors), max(cells(n), rows.sparkSession.sparkContext.defaultParallelism)

    any_score = [F.array(F.lit(int(end)).cast("long")).alias(name) for name, end in (("low", WIDEST.min), ("high", WIDEST.max))]
    best = written(search(anchors.select("*", *any_score), rows, positives, True, grid)
                   .select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "positives")

    percent = lambda part: F.col("positive_score").cast("decimal(20,0)") * part / 100
    low, high = F.ceil(percent(LOWEST)).cast("long"), F.floor(percent(HIGHEST)).cast("long")
    each = lambda value, none: F.array(*[F.coalesce(F.max(F.when(F.col("band") == j, value)), F.lit(int(none))) for j in range(positives)])
    bands = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(each(low, WIDEST.max).alias("low"), each(high, WIDEST.min).alias("high"))
    return (search(anchors.join(bands, "vec_id"), rows, negatives, False, grid).join(best, ["anchor_id", "band"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
