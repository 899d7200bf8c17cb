"""Current rating of each (user, movie): a keyed table merged from batches of rows.

The winner of a key is the maximum of a total order over its rows: timed rows
beat untimed rows, then the later time, then the greater rating (NULL lowest),
then the greater ``ts`` text.  Taking a maximum is associative, commutative and
idempotent, so merging batches in any split and any order gives the same table
as one merge, and merging a batch twice changes nothing.  The maximum is a
partial aggregate: each task reduces its rows per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.expressions import rating_time

KEY = ["user_id", "movie_id"]
COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _order_struct() -> F.Column:
    # NULL is the lowest value of a field, so each value travels once and needs no flag.
    return F.struct("_time", "rating", "ts")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) with a user and a movie: the winning row."""
    keyed = (rows.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
             .withColumn("_time", rating_time(F.col("ts"))))
    # The winner is the maximum of a struct, which Spark aggregates by sorting
    # (struct buffers are not fixed-width); it still combines map-side first.
    best = keyed.groupBy(*KEY).agg(F.max(_order_struct()).alias("_w"))
    return best.select(*KEY, F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"))


def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The keyed table after merging ``batch`` into ``current``."""
    rows = batch.select(*COLUMNS)
    if current is not None:
        rows = current.select(*COLUMNS).unionByName(rows)
    return latest_per_key(rows)
