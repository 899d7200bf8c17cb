"""Connected components of a link table by alternating star contractions, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select("low", "node")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("node"), F.col("m").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("m"))
    moved = links.where("low IS NOT NULL").join(least, "node")
    return (moved.where("low > m").select(F.col("low").alias("node"), F.col("m").alias("low"))
            .union(least.select("node", F.col("m").alias("low"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest member ``root`` of its component, for every node that is not a root itself.

    ``links`` has two columns of one orderable type, in any direction; repeats, nulls and links of a node to
    itself do no harm.  Each round halves the distances at least and is written, so lineage stays short; a
    hub's links are pre-aggregated and its join can be split, so no node's neighbourhood meets in one task.
    """
    a, b = links.columns
    now = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
                  "components")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.withColumnRenamed("low", "root")
        state = mark
        now = written(_small_star(_large_star(now)), "components")
