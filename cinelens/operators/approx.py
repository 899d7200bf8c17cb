"""Approximate counts with mergeable sketches.

Each sketch is built per task and merged in the final aggregate, so only
sketches cross the network, never the raw keys:

* distinct counts use DataSketches HLL (``hll_sketch_agg``), which is exact in
  its list mode for small sets and has a relative standard error of about
  ``1.04 / sqrt(2^lg_k)`` once dense;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``, whose
  count error is at most about ``3.5 / max_tracked`` of the total weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.functions.expressions import ASCII_WORD
from cinelens.operators.text import tokenize

# lg of the number of HLL buckets: 2^14 buckets, about 0.8% standard error.
PER_GROUP_LG_K = 14
# 2^16 buckets for a single global estimate, about 0.4% standard error.
GLOBAL_LG_K = 16
# Items tracked by the frequent-items sketch; the count error stays below 0.01% of the total.
MAX_TRACKED = 65536
# Partial sketches merged per group in the first level of a global merge.
MERGE_FANIN = 256


def _merge_group() -> Column:
    """A first-level merge group: the task's partition id modulo ``MERGE_FANIN``.

    A single global group would send one partial sketch per map task to one
    reducer; grouping by this column first merges the map tasks' sketches in
    up to ``MERGE_FANIN`` reducers, and only those sketches meet in the last
    one (a two-level tree).
    """
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_FANIN))


def _null_safe_key(*cols: str) -> Column:
    """A text key of several columns in which NULL differs from every value."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.concat_ws(":", *parts)


def distinct_raters_per_movie(ratings: DataFrame, lg_k: int = PER_GROUP_LG_K) -> DataFrame:
    """``movie_id, raters``: estimated distinct non-NULL users per non-NULL movie."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("double")
                 .alias("raters")))


def rating_totals(ratings: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Exact raw row count and estimated distinct (user, movie, rating) triples with a user."""
    key = F.when(F.col("user_id").isNotNull(), _null_safe_key("user_id", "movie_id", "rating"))
    level = (ratings.select(_merge_group().alias("_g"), key.alias("_key")).groupBy("_g")
             .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("_key", lg_k).alias("_sk")))
    return level.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_total"),
                     F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sk")), F.lit(0)).cast("double")
                     .alias("n_distinct"))


def heavy_hitters(values: DataFrame, column: str, k: int = 100, max_tracked: int = MAX_TRACKED) -> DataFrame:
    """``column, n_est``: the ``k`` most frequent non-NULL values with estimated counts.

    Frequent-items sketches are mergeable: per-task sketches are combined per
    merge group, then once more, keeping the sketch's error bound.  Without
    values there is no sketch to merge, and no row.
    """
    level = (values.where(F.col(column).isNotNull())
             .select(_merge_group().alias("_g"), F.col(column))
             .groupBy("_g").agg(F.expr(f"approx_top_k_accumulate({column}, {int(max_tracked)})").alias("_sk")))
    top = level.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sk, {int(max_tracked)}), {int(k)})")
                    .alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("double").alias("n_est"))


def movie_popularity_top(ratings: DataFrame, k: int = 100) -> DataFrame:
    return heavy_hitters(ratings.select("movie_id"), "movie_id", k)


def top_words(lines: DataFrame, k: int = 100, pattern: str = ASCII_WORD) -> DataFrame:
    return heavy_hitters(tokenize(lines, pattern), "word", k)
