"""Streaming jobs: final results equal the batch results, across restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelens.plans import streaming_jobs as sj
from cinelens.sources import tables
from cinelens.streaming import jobs as J
from cinelens.streaming.similarity import HISTORY_BUCKETS, SimilarityState, stream_similarity_update

from oracle import same_rows

CASES = {
    "streaming_rating_histogram": (sj.streaming_rating_histogram, sj.STREAMING_RATING_HISTOGRAM_SQL),
    "streaming_movie_popularity": (sj.streaming_movie_popularity, sj.STREAMING_MOVIE_POPULARITY_SQL),
    "streaming_word_count": (sj.streaming_word_count, sj.STREAMING_WORD_COUNT_SQL),
    "streaming_station_minimum": (sj.streaming_station_minimum, sj.STREAMING_STATION_MINIMUM_SQL),
    "streaming_customer_spend": (sj.streaming_customer_spend, sj.STREAMING_CUSTOMER_SPEND_SQL),
    "streaming_ratings_per_day": (sj.streaming_ratings_per_day, sj.STREAMING_RATINGS_PER_DAY_SQL),
    "streaming_similarity_update": (sj.streaming_similarity_update, sj.STREAMING_SIMILARITY_UPDATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    same_rows(job(spark, odd_dir), sql, odd_dir)


def _split_files(spark, df, n):
    """Write ``df`` as ``n`` files of consecutive rows, in the table's row order."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    total = df.count()
    rows = (df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
            .withColumn("_part", F.floor(F.col("_pos") * n / F.lit(total)).cast("int")))
    paths = []
    for i in range(n):
        p = os.path.join(out, f"part-{i:03d}")
        rows.where(F.col("_part") == i).drop("_part", "_pos").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, upto, folder):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.symlink(p, target)


@pytest.mark.parametrize("kind", ["histogram", "per_day", "similarity"])
def test_restart_neither_loses_nor_double_counts(spark, small_dir, kind):
    ratings = tables.ratings(spark, small_dir)
    parts = _split_files(spark, ratings, 5)
    src = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    run = {
        "histogram": (lambda: J.stream_rating_histogram(spark, src + "/*/*.parquet", out, 1),
                      sj.STREAMING_RATING_HISTOGRAM_SQL),
        "per_day": (lambda: J.stream_ratings_per_day(spark, src + "/*/*.parquet", out, 1),
                    sj.STREAMING_RATINGS_PER_DAY_SQL),
        "similarity": (lambda: stream_similarity_update(spark, src + "/*/*.parquet", out, 1),
                       sj.STREAMING_SIMILARITY_UPDATE_SQL),
    }[kind]
    _stage(parts, 2, src)
    run[0]()
    _stage(parts, 5, src)
    run[0]()
    result = run[0]()  # nothing new: a replayed run changes nothing
    same_rows(result, run[1], small_dir)


def test_a_small_batch_reads_a_small_part_of_the_history(spark, tmp_path):
    state = SimilarityState(spark, str(tmp_path))
    rows = spark.range(20_000).selectExpr("id % 2000 AS user_id", "id % 97 AS movie_id", "5 AS rating", "'1' AS ts")
    state.apply(rows.where("movie_id < 50"), 0)
    state.apply(rows.where("movie_id >= 50"), 1)
    new = spark.createDataFrame([(7, 200, 4, "2")], "user_id long, movie_id long, rating int, ts string")
    state.apply(new, 2)
    near = state.history_of(spark.createDataFrame([(state_bucket(spark, 7),)], "bucket int"))
    assert near.where("user_id = 7").count() == 11 and near.count() < 700 and len(near.inputFiles()) <= 600
    assert state.similarity().where("movie2 = 200").count() == 10


def state_bucket(spark, user):
    return spark.range(1).select(F.pmod(F.xxhash64(F.lit(user).cast("long")), F.lit(HISTORY_BUCKETS)).cast("int")).first()[0]
