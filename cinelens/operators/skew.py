"""Salted equi-joins for keys that may hold a large share of all rows.

Pairing a user's ratings with each other costs ``n^2`` for a user with ``n``
rows, and a plain join on the user sends all of that work to one task.  Here a
key with more than ``chunk`` rows on the probe side is split into at least
``ceil(n / chunk)`` salts: each probe row goes to one salt chosen from a hash of
its own values, and the build-side rows of that key are replicated once per
salt.  Every probe/build row combination still meets exactly once, but in as
many tasks of at most about ``chunk * m`` work each.  Keys at or below
``chunk`` keep a single salt and are not replicated.

The per-key counts are a partial aggregate (map-side combined).  The heavy-key
table has at most ``rows / chunk`` rows and usually a handful.  Only heavy
keys' rows take the salted path; all other rows take a plain equi-join, which
for a self-join shuffles the input once and reuses that exchange for both
sides (salting every row would shuffle it twice).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096
# Largest heavy-key table sent whole to every task.
BROADCAST_KEYS = 100_000


# Rows that one task groups or sorts, about.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame, count: int | None = None) -> int:
    """How many tasks to deal ``rows`` to, so that the memory of each does not grow with their number (``count``, if known)."""
    count = rows.count() if count is None else count
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS))


def key_salts(probe: DataFrame, key: str, chunk: int = DEFAULT_CHUNK, upper: DataFrame | None = None) -> DataFrame:
    """``key, salts`` for keys whose probe-side row count exceeds ``chunk``.

    A salt has at most ``chunk`` rows of the probe side, and fewer where these
    would form more than ``TASK_ROWS`` pairs with as many rows as the key has.

    ``upper``, when given, is a cheaper table with at least as many rows per
    key as ``probe`` (for example the raw rows that ``probe`` collapses): its
    per-key counts are a map-side combined count without a large shuffle, and
    only keys above ``chunk`` there are counted exactly in ``probe``.  Without
    such keys ``probe`` is not evaluated at all.
    """
    if upper is not None:
        counts = upper.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        candidates = counts.where(F.col("_rows") > chunk).select(key).limit(BROADCAST_KEYS + 1).collect()
        spark = probe.sparkSession
        if not candidates:
            return spark.createDataFrame([], f"{key} {probe.schema[key].dataType.simpleString()}, _salts int")
        if len(candidates) <= BROADCAST_KEYS:
            keep = F.broadcast(spark.createDataFrame(candidates, counts.select(key).schema))
            probe = probe.join(keep, key, "left_semi")
    counts = probe.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    salts = F.greatest(F.ceil(F.col("_rows") / F.lit(chunk)), F.ceil(F.col("_rows") * F.col("_rows") / F.lit(2 * TASK_ROWS)))
    return counts.where(F.col("_rows") > chunk).select(key, salts.cast("int").alias("_salts"))


def _prefixed(joined: DataFrame, probe_cols: list[str], build_cols: list[str]) -> DataFrame:
    return joined.select(*[F.col(f"p.{c}").alias(f"p_{c}") for c in probe_cols],
                         *[F.col(f"b.{c}").alias(f"b_{c}") for c in build_cols])


def _condition(key: str, extra: Column | None, salted: bool) -> Column:
    cond: Column = F.col(f"p.{key}") == F.col(f"b.{key}")
    if salted:
        cond = cond & (F.col("p._salt") == F.col("b._salt"))
    return cond if extra is None else cond & extra


def _plain_join(probe: DataFrame, build: DataFrame, key: str, condition) -> DataFrame:
    """Equi-join on ``key``.  A sort-merge join, so both sides are spread over the
    shuffle partitions whatever their size estimate; a self-join shuffles its
    input once and reuses the exchange for both sides."""
    joined = probe.alias("p").join(build.alias("b").hint("merge"), _condition(key, condition, False), "inner")
    return _prefixed(joined, probe.columns, build.columns)


def _salted_join(probe: DataFrame, build: DataFrame, key: str, condition, salts: DataFrame, tasks: int) -> DataFrame:
    """Join on ``(key, salt)``: probe rows take one salt, build rows are replicated per salt.

    The few rows of a salt form many pairs, so salts are dealt to a stated number of tasks, not merged by their size.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in probe.columns])
    p = (probe.join(salts, key, "left")
         .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                     .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
         .drop("_salts"))
    b = (build.join(salts, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
         .drop("_salts"))
    p, b = p.repartition(tasks, key, "_salt"), b.repartition(tasks, key, "_salt")
    joined = p.alias("p").join(b.alias("b").hint("merge"), _condition(key, condition, True), "inner")
    return _prefixed(joined, probe.columns, build.columns)


def salted_join(probe: DataFrame, build: DataFrame, key: str, condition: Column | None = None,
                chunk: int = DEFAULT_CHUNK, upper: DataFrame | None = None) -> DataFrame:
    """Inner join of ``probe`` and ``build`` on ``key`` plus an optional ``condition``.

    The condition refers to the sides as ``F.col("p.<column>")`` and
    ``F.col("b.<column>")``.  The result has the probe columns prefixed ``p_``
    and the build columns prefixed ``b_``.

    Keys at or below ``chunk`` probe rows (normally all of them) take a plain
    equi-join on the key.  Heavy keys, when there are any, are fetched as a
    small table (at most ``BROADCAST_KEYS`` rows, broadcast) and their rows
    alone take the salted join; the two results are concatenated.  If there
    are more heavy keys than that, the heavy-key table is checkpointed and
    every row takes the salted path through a shuffled join.  ``upper`` is
    passed on to :func:`key_salts`.
    """
    spark = probe.sparkSession
    salts = key_salts(probe, key, chunk, upper)
    rows = salts.limit(BROADCAST_KEYS + 1).collect()
    if not rows:
        return _plain_join(probe, build, key, condition)
    if len(rows) > BROADCAST_KEYS:
        from cinelens.sources.storage import checkpoint_root
        checkpoint_root(spark)
        salts = salts.checkpoint(eager=True)
        tasks = max(spark.sparkContext.defaultParallelism, salts.agg(F.sum("_salts")).first()[0])
        return _salted_join(probe, build, key, condition, salts, tasks)
    heavy = F.broadcast(spark.createDataFrame(rows, salts.schema))
    light = _plain_join(probe.join(heavy, key, "left_anti"), build.join(heavy, key, "left_anti"), key,
                        condition)
    hot = _salted_join(probe.join(heavy, key, "left_semi"), build.join(heavy, key, "left_semi"), key,
                       condition, heavy, max(spark.sparkContext.defaultParallelism, sum(r["_salts"] for r in rows)))
    return light.unionByName(hot)


def self_join(rows: DataFrame, key: str, condition: Column, collapse: Callable[[DataFrame], DataFrame],
              chunk: int = DEFAULT_CHUNK) -> tuple[DataFrame, int]:
    """:func:`salted_join` of ``collapse(rows)`` with itself, and how many rows it has at most where ``condition`` orders them.

    A few rows of a key form many pairs, so rows are dealt by key to as many
    tasks as their pairs fill, and are collapsed and joined where they are: they
    are shuffled once.  ``collapse`` groups rows by the key and other columns.
    Keys with more than ``chunk`` rows, or whose pairs alone would overfill a
    task, are collapsed first, are written once and take the salted join.  No
    key may be NULL.
    """
    spark, n = rows.sparkSession, F.col("_rows")
    chunk = min(chunk, math.isqrt(2 * TASK_ROWS))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    found = (counts.groupBy(F.when(n > chunk, F.col(key)).alias(key)).agg(F.sum(F.when(n <= chunk, n * n)).alias("_met"))
             .limit(BROADCAST_KEYS + 1).collect())
    heavy = [(r[key],) for r in found if r[key] is not None]
    all_salted = bool(heavy) and len(found) > BROADCAST_KEYS
    parts, pairs = [], 0
    if heavy:
        from cinelens.sources.storage import checkpoint_root
        checkpoint_root(spark)
        keys = F.broadcast(spark.createDataFrame(heavy, rows.select(key).schema))
        hot = collapse(rows if all_salted else rows.join(keys, key, "left_semi")).checkpoint(eager=True)
        pairs += hot.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).agg(F.sum(n * n)).first()[0] // 2
        parts.append(salted_join(hot, hot, key, condition, chunk))
        rows = rows.join(keys, key, "left_anti")
    if not all_salted:
        light = sum(r["_met"] for r in found if r[key] is None) // 2
        once = collapse(rows.repartition(tasks_for(rows, light), key))
        parts.append(_plain_join(once, once, key, condition))
        pairs += light
    return reduce(DataFrame.unionByName, parts), pairs
