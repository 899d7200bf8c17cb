"""Rating profile operators: deduplication, totals, histograms, per-key counts, splits.

Two populations are used on purpose.  *Raw rows* (every row, repeats and header
lines included) drive popularity and the raw histogram.  *Distinct triples*,
the distinct ``(user_id, movie_id, rating)`` of rows that have a user, drive the
profile.  NULL movie ids and ratings are kept as values in the triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.expressions import SPLIT_SEED, SPLIT_TRAIN_CUT, rating_time, split_label, utc_day
from cinelens.operators.skew import tasks_for

TRIPLE = ["user_id", "movie_id", "rating"]


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not NULL (a header line read as data has NULL keys)."""
    return df.where(F.col(key).isNotNull())


def drop_null_users(ratings: DataFrame) -> DataFrame:
    """Rows that have a user; a header line read as data has none and goes too."""
    return drop_null_keys(ratings, "user_id")


def dealt_by_triple(rows: DataFrame) -> DataFrame:
    """The triples of ``rows``, repeats included, dealt to tasks by their values, so that each can be grouped in one task.

    Few triples repeat, so grouping them in the tasks that read the input as well would hold nearly all rows of an
    input split in memory.  A hot user's triples are spread over all tasks, whose number grows with the rows.
    """
    return rows.select(*TRIPLE).repartition(tasks_for(rows), *TRIPLE)


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id, rating) triples of rows with a user."""
    return dealt_by_triple(drop_null_users(ratings)).distinct()


def rating_totals(ratings: DataFrame) -> DataFrame:
    """One row: raw row count and distinct triple count.

    Each distinct triple carries its raw multiplicity, so the raw total is a sum
    over the triples plus the rows without a user.
    """
    per_triple = dealt_by_triple(drop_null_users(ratings)).groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("rows"))
    no_user = ratings.where(F.col("user_id").isNull()).agg(F.count(F.lit(1)).alias("rows"))
    counts = per_triple.select("rows", F.lit(1).alias("triples")).unionByName(no_user.select("rows", F.lit(0).alias("triples")))
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_total"),
                      F.coalesce(F.sum("triples"), F.lit(0)).cast("bigint").alias("n_distinct"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Distinct triples per rating value, NULL rating a group of its own."""
    return distinct_ratings(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def raw_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Raw rows per rating value, in ascending rating order (NULL first)."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("rating").asc_nulls_first()))


def ratings_per_user(ratings: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct triples per user, largest first, ties by ascending user id."""
    out = (distinct_ratings(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("user_id")))
    return out.limit(limit) if limit is not None else out


def ratings_per_movie(ratings: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct triples per movie id (NULL id a group, sorted last), largest first."""
    out = (distinct_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.col("movie_id").asc_nulls_last()))
    return out.limit(limit) if limit is not None else out


def train_test_split(triples: DataFrame, seed: int = SPLIT_SEED, cut: int = SPLIT_TRAIN_CUT) -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its triple.

    The label is a pure function of the row's values, so it is reproducible,
    independent of partitioning and identical for identical triples; no sort or
    sample is involved.
    """
    return triples.withColumn(
        "split", split_label(F.col("user_id"), F.col("movie_id"), F.col("rating"), seed, cut))


def split_sizes(split_triples: DataFrame) -> DataFrame:
    return split_triples.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def split_rating_histogram(split_triples: DataFrame) -> DataFrame:
    return split_triples.groupBy("split", "rating").agg(F.count(F.lit(1)).alias("n"))


def profile_counts(split_triples: DataFrame) -> DataFrame:
    """``measure, key, n`` for every grouped family of the profile, in one aggregation.

    Each labelled triple is expanded into one row per family ('distinct', its
    split, 'per_rating', 'per_user', 'per_movie'), so all counts share a single
    partial aggregate and a single shuffle instead of one job per count.
    """
    fanned = split_triples.select(F.explode(F.array(
        F.struct(F.lit("distinct").alias("measure"), F.lit(None).cast("bigint").alias("key")),
        F.struct(F.col("split").alias("measure"), F.lit(None).cast("bigint").alias("key")),
        F.struct(F.lit("per_rating").alias("measure"), F.col("rating").cast("bigint").alias("key")),
        F.struct(F.lit("per_user").alias("measure"), F.col("user_id").alias("key")),
        F.struct(F.lit("per_movie").alias("measure"), F.col("movie_id").alias("key")),
    )).alias("m"))
    return (fanned.groupBy(F.col("m.measure").alias("measure"), F.col("m.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))


def rating_profile(ratings: DataFrame) -> DataFrame:
    """The whole profile as ``(measure, key, n)`` rows: the raw total plus :func:`profile_counts`.

    The triples are grouped once with their raw multiplicity, so the raw total
    and the distinct triples come from the same aggregation.
    """
    per_triple = (ratings
                  .groupBy(F.col("user_id").isNull().alias("no_user"), *TRIPLE)
                  .agg(F.count(F.lit(1)).alias("rows")))
    total = per_triple.agg(F.lit("total").alias("measure"), F.lit(None).cast("bigint").alias("key"),
                           F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n"))
    return total.unionByName(profile_counts(train_test_split(per_triple.where(~F.col("no_user")))))


def retention(ratings: DataFrame) -> DataFrame:
    """``cohort, month_no, active, cohort_size``: users who rate again in the months after their first.

    A user's cohort is the UTC month of their first row; rows without a user or a readable time are left out.
    Each task reduces its rows to a user's months, so repeats and heavy users cost no more than one row a month.
    """
    month = F.trunc(utc_day(rating_time(F.col("ts"))), "month")
    months = (ratings.where(F.col("user_id").isNotNull()).select("user_id", month.alias("month")).where(F.col("month").isNotNull())
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    month_no = F.months_between("month", "cohort").cast("int")
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", month_no.alias("month_no")).agg(F.count(F.lit(1)).alias("active")))
    # Every user of a cohort is active in its month 0.
    size = F.max(F.when(F.col("month_no") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "month_no", "active", size.alias("cohort_size"))
