"""Similar-movie jobs: pair tables, anchored neighbour lists, per-movie top lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.operators import backtest as B
from cinelens.operators import catalog as C
from cinelens.operators import ratings as R
from cinelens.operators import similarity as S
from cinelens.operators.candidates import CELL_ROWS, best_candidates
from cinelens.sources import storage
from cinelens.sources import tables

TARGET = 1

LIKED_ROWS_SQL = """
  SELECT user_id, movie_id, rating FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 3
"""
PAIR_SUMS_TEMPLATE = """
  SELECT a.movie_id AS movie1, b.movie_id AS movie2,
         sum(CAST(a.rating AS BIGINT) * b.rating) AS sxy,
         sum(CAST(a.rating AS BIGINT) * a.rating) AS sxx,
         sum(CAST(b.rating AS BIGINT) * b.rating) AS syy,
         count(*) AS num_pairs
  FROM ({rows}) a JOIN ({rows}) b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2
"""
PAIR_SCORES_TEMPLATE = """
  SELECT movie1, movie2, CAST(sxy AS DOUBLE) / (sqrt(sxx) * sqrt(syy)) AS score,
         CAST(num_pairs AS BIGINT) AS num_pairs
  FROM ({sums})
"""
TITLES_SQL = "SELECT movie_id, max(title) AS title FROM movie_titles GROUP BY movie_id"


def pair_scores_sql(rows_sql: str) -> str:
    """SQL of the pair scores over a query of (user_id, movie_id, rating) rows."""
    return PAIR_SCORES_TEMPLATE.format(sums=PAIR_SUMS_TEMPLATE.format(rows=rows_sql))


ITEM_SIMILARITY_SQL = pair_scores_sql(LIKED_ROWS_SQL)


def neighbours_sql(pairs_sql: str, target: int = TARGET) -> str:
    """SQL of the target's partners over a pair-score query."""
    return f"""
  SELECT CASE WHEN movie1 = {target} THEN movie2 ELSE movie1 END AS movie_id, score, num_pairs
  FROM ({pairs_sql}) WHERE movie1 = {target} OR movie2 = {target}
"""


def top_similar_sql(pairs_sql: str, target: int = TARGET) -> str:
    """SQL of the target's ten best qualifying partners, with titles."""
    return f"""
  SELECT n.movie_id, t.title, n.score, n.num_pairs
  FROM ({neighbours_sql(pairs_sql, target)}) n LEFT JOIN ({TITLES_SQL}) t ON n.movie_id = t.movie_id
  WHERE n.score > 0.97 AND n.num_pairs > 50
  ORDER BY n.score DESC, n.movie_id LIMIT 10
"""


SIMILAR_MOVIES_SQL = top_similar_sql(ITEM_SIMILARITY_SQL)
MOVIE_NEIGHBOURS_SQL = neighbours_sql(ITEM_SIMILARITY_SQL)
STRONG_PAIRS_SQL = f"""
SELECT * FROM ({ITEM_SIMILARITY_SQL})
WHERE (movie1 = {TARGET} OR movie2 = {TARGET}) AND score > 0.97 AND num_pairs > 50
"""
LIKED_RATINGS_SQL = "SELECT * FROM movie_ratings WHERE rating > 3"
CO_RATING_PAIRS_SQL = """
SELECT a.movie_id AS movie1, b.movie_id AS movie2, a.rating AS rating1, b.rating AS rating2
FROM movie_ratings a JOIN movie_ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""
DISTINCT_LIKED_ROWS_SQL = """
  SELECT DISTINCT user_id, movie_id, rating FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 3
"""
SIMILAR_MOVIES_DISTINCT_SQL = top_similar_sql(pair_scores_sql(DISTINCT_LIKED_ROWS_SQL))
TRAIN_LIKED_ROWS_SQL = """
  SELECT user_id, movie_id, rating FROM (
    SELECT DISTINCT user_id, movie_id, rating FROM movie_ratings WHERE user_id IS NOT NULL)
  WHERE movie_id IS NOT NULL AND rating > 3
    AND CAST('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id, rating)), 1, 8) AS BIGINT)
        < 3221225472
"""
SIMILAR_MOVIES_TRAIN_SQL = top_similar_sql(pair_scores_sql(TRAIN_LIKED_ROWS_SQL))
TOP_NEIGHBOURS_TEMPLATE = """
SELECT movie_id, rank, neighbour_id, score, num_pairs FROM (
  SELECT movie_id, neighbour_id, score, num_pairs,
         row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbour_id) AS rank
  FROM (SELECT movie1 AS movie_id, movie2 AS neighbour_id, score, num_pairs FROM q
        UNION ALL SELECT movie2, movie1, score, num_pairs FROM q))
WHERE rank <= 10
"""


def top_neighbours_sql(pairs_sql: str) -> str:
    """SQL of every movie's ten best qualifying partners."""
    qualifying = f"SELECT * FROM ({pairs_sql}) WHERE score > 0.97 AND num_pairs > 50"
    return f"WITH q AS ({qualifying}) " + TOP_NEIGHBOURS_TEMPLATE


SIMILAR_MOVIES_ALL_SQL = top_neighbours_sql(ITEM_SIMILARITY_SQL)
USER_RECOMMENDATIONS_SQL = f"""
WITH q AS (SELECT * FROM ({ITEM_SIMILARITY_SQL}) WHERE score > 0.97 AND num_pairs > 50),
edges AS (SELECT movie1 AS src, movie2 AS dst, score FROM q
          UNION ALL SELECT movie2, movie1, score FROM q),
liked AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 3),
seen AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings
         WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
cand AS (SELECT l.user_id, e.dst AS movie_id, sum(e.score) AS pred
         FROM liked l JOIN edges e ON l.movie_id = e.src GROUP BY 1, 2)
SELECT user_id, rank, movie_id, pred FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY pred DESC, movie_id) AS rank
  FROM cand c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id))
WHERE rank <= 10
"""
SPLIT_TRIPLES_SQL = """
  SELECT DISTINCT user_id, movie_id, rating,
         CAST('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id, rating)), 1, 8) AS BIGINT) < 3221225472 AS in_train
  FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""
SIMILARITY_RECOMMENDER_BACKTEST_SQL = f"""
WITH split AS ({SPLIT_TRIPLES_SQL}),
train AS (SELECT user_id, movie_id, rating FROM split WHERE in_train),
seen AS (SELECT DISTINCT user_id, movie_id FROM train),
held AS (SELECT DISTINCT user_id, movie_id FROM split WHERE NOT in_train AND rating > 3
         EXCEPT SELECT user_id, movie_id FROM seen),
q AS (SELECT * FROM ({pair_scores_sql("SELECT * FROM train WHERE rating > 3")}) WHERE score > 0.97 AND num_pairs > 50),
edges AS (SELECT movie1 AS src, movie2 AS dst, score FROM q UNION ALL SELECT movie2, movie1, score FROM q),
summed AS (
  SELECT user_id, dst AS movie_id, sum(score) AS value
  FROM (SELECT DISTINCT user_id, movie_id FROM train WHERE rating > 3) l JOIN edges ON l.movie_id = src
  GROUP BY ALL),
popular AS (
  SELECT u.user_id, m.movie_id, m.value
  FROM (SELECT DISTINCT user_id FROM held) u, (SELECT movie_id, count(*) AS value FROM train GROUP BY movie_id) m),
ranked AS (
  SELECT name, user_id, movie_id, row_number() OVER (PARTITION BY name, user_id ORDER BY value DESC, movie_id) AS position
  FROM (SELECT 'similarity' AS name, * FROM summed UNION ALL SELECT 'popularity', * FROM popular) c
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id)),
hits AS (SELECT name, position FROM ranked JOIN held USING (user_id, movie_id))
SELECT CAST(k AS INT) AS k, (SELECT count(*) FROM held) AS held_out,
       (SELECT count(*) FROM hits WHERE name = 'similarity' AND position <= k) AS similarity_hits,
       (SELECT count(*) FROM hits WHERE name = 'popularity' AND position <= k) AS popularity_hits
FROM range(1, 11) t(k)
"""


def _titled_top(neighbours: DataFrame, movies: DataFrame, k: int = S.TOP_K) -> DataFrame:
    top = S.top_k_neighbours(neighbours, k)
    return (C.titles_for_few(top, movies).select("movie_id", "title", "score", "num_pairs")
            .orderBy(F.desc("score"), F.asc("movie_id")))


def similar_to(ratings: DataFrame, movies: DataFrame, movie_id: int = TARGET,
               min_score: float = S.MIN_SCORE, min_pairs: int = S.MIN_PAIRS, k: int = S.TOP_K) -> DataFrame:
    """The ``k`` movies most similar to ``movie_id`` above the thresholds, with titles."""
    return _titled_top(S.qualifying(S.neighbour_sums(ratings, movie_id), min_score, min_pairs), movies, k)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most similar to movie 1 over raw liked co-ratings, with titles."""
    return similar_to(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def similar_movies_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most similar to movie 1 over distinct rating triples, with titles."""
    triples = R.distinct_ratings(tables.ratings(spark, data_dir))
    return similar_to(triples, tables.movies(spark, data_dir))


def similar_movies_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most similar to movie 1 over the train split, with titles."""
    triples = R.train_test_split(R.distinct_ratings(tables.ratings(spark, data_dir)))
    train = triples.where(F.col("split") == "train").drop("split")
    return similar_to(train, tables.movies(spark, data_dir))


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with liked co-ratings with movie 1, with score and support, unthresholded."""
    return S.neighbour_sums(tables.ratings(spark, data_dir), TARGET)


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows rated strictly above 3."""
    return S.liked_ratings(tables.ratings(spark, data_dir))


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of one user's rating rows for two movies, smaller movie first."""
    return S.co_rating_pairs(tables.ratings(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs similarity, written as a pair table for later lookups and read back."""
    sims = S.item_similarity(tables.ratings(spark, data_dir))
    table_dir = storage.job_dir(spark, "item_similarity", "pairs")
    path = storage.publish(sims, table_dir)
    return spark.read.parquet(path)


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the target above the thresholds, from the anchored neighbour sums."""
    target = F.lit(TARGET).cast("bigint")
    pairs = S.neighbour_sums(tables.ratings(spark, data_dir), TARGET).select(
        F.least(target, "movie_id").alias("movie1"), F.greatest(target, "movie_id").alias("movie2"), "score", "num_pairs")
    return S.strong_pairs(pairs, TARGET)


def neighbour_table(ratings: DataFrame, k: int = S.TOP_K, reach: DataFrame | None = None) -> DataFrame:
    """Each movie's ``k`` best qualifying partners over all pairs."""
    return S.top_neighbours(S.strong_similarity(ratings, reach=reach), k)


def keyed_by_movie(table: DataFrame) -> DataFrame:
    """Rows sorted by movie within each file (the window already grouped them by
    movie), so Parquet min/max statistics let a lookup of one movie skip row groups."""
    return table.sortWithinPartitions("movie_id", "rank")


def similar_movies_all(spark: SparkSession, data_dir: str, reach: DataFrame | None = None) -> DataFrame:
    """The neighbour table keyed by movie, written for lookups and read back."""
    table = keyed_by_movie(neighbour_table(tables.ratings(spark, data_dir), reach=reach))
    path = storage.publish(table, storage.job_dir(spark, "similar_movies_all", "neighbours"))
    return spark.read.parquet(path).select("movie_id", "rank", "neighbour_id", "score", "num_pairs")


# Largest table of scored pairs that one task holds whole; larger ones are dealt to several.
BROADCAST_EDGE_ROWS = 2_000_000
# Rating rows from which one user's candidates are spread over many tasks.
HEAVY_USER_ROWS = 20_000
# Tasks that share the candidates of such a user, at least.
HEAVY_USER_TASKS = 8


def recommendations(ratings: DataFrame, k: int = S.TOP_K, sims: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, movie_id, pred``: unrated movies scored by summed similarity.

    Each liked movie of a user (counted once) contributes the score of every
    qualifying pair it forms.  The ratings are reduced to distinct (user, movie)
    flags, which are dealt by user; the candidate sums, the exclusion of rated
    movies and the per-user top ``k`` are the work of one task for a user
    (:func:`best_candidates`).  For users with more than ``HEAVY_USER_ROWS``
    rating rows, or with more than ``BROADCAST_EDGE_ROWS`` scored pairs, many
    tasks share the candidates, and only the best ``k`` of each meet.
    """
    if sims is None:
        sims = S.strong_similarity(ratings)
    q = S.qualifying(sims)
    edges = (q.select(F.col("movie1").alias("src"), F.col("movie2").alias("movie_id"), "score")
             .unionByName(q.select(F.col("movie2").alias("src"), F.col("movie1").alias("movie_id"), "score")))
    n_edges = edges.count()
    blocks = 1 if n_edges <= BROADCAST_EDGE_ROWS else max(2, math.ceil(n_edges / 1_000_000))
    keyed = (ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
             .select("user_id", "movie_id", "rating"))
    # Repeats collapse map-side while rows are spread by (user, movie); only the
    # compact (user, movie) table, at most one row per catalogued movie per user,
    # is then shuffled by user.
    seen = keyed.groupBy("user_id", "movie_id").agg(F.coalesce(F.max(F.col("rating") > 3), F.lit(False)).alias("liked"))
    # At most one row for HEAVY_USER_ROWS rating rows.
    heavy = F.broadcast(keyed.groupBy("user_id").count().where(F.col("count") > HEAVY_USER_ROWS).select("user_id"))
    groups = math.ceil(max(1, keyed.count()) / CELL_ROWS)
    light = best_candidates(seen.join(heavy, "user_id", "left_anti"), edges,
                            max(groups, 4 * ratings.sparkSession.sparkContext.defaultParallelism), blocks, k)
    spread = best_candidates(seen.join(heavy, "user_id", "left_semi"), edges, groups, max(blocks, HEAVY_USER_TASKS), k)
    return light.unionByName(spread)


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations written partitioned by a hash bucket of the user, and read back."""
    ratings = tables.ratings(spark, data_dir)
    out = storage.job_dir(spark, "user_recommendations")
    # The qualifying pairs are written once so the edge count and the join read them, not a recomputation.
    S.strong_similarity(ratings).write.parquet(f"{out}/pairs")
    recs = recommendations(ratings, sims=spark.read.parquet(f"{out}/pairs"))
    # Each task writes at most one file per bucket.
    (recs.withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(64)))
     .write.partitionBy("user_bucket").parquet(f"{out}/recommendations"))
    schema = "user_id bigint, rank int, movie_id bigint, pred double, user_bucket int"
    return (spark.read.schema(schema).parquet(f"{out}/recommendations")
            .select("user_id", "rank", "movie_id", "pred"))


def approx_similar_movies(spark: SparkSession, data_dir: str, reach: DataFrame | None = None) -> DataFrame:
    """Each movie's ten best partners from sampled co-ratings (estimated score and support)."""
    sims = S.approx_item_similarity(tables.ratings(spark, data_dir), min_pairs=S.MIN_PAIRS, reach=reach)
    table = keyed_by_movie(S.top_neighbours(S.qualifying(sims)))
    path = storage.publish(table, storage.job_dir(spark, "approx_similar_movies", "neighbours"))
    return spark.read.parquet(path).select("movie_id", "rank", "neighbour_id", "score", "num_pairs")


def similarity_recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out liked movies the similarity recommender finds among a user's first k, beside a popularity list.

    Both lists are learned from the train split; recommendations are made for users with a held-out movie only.
    """
    out = storage.job_dir(spark, "similarity_recommender_backtest")
    triples = R.train_test_split(R.distinct_ratings(tables.ratings(spark, data_dir)).where(F.col("movie_id").isNotNull()))
    triples.write.parquet(f"{out}/split")
    split = spark.read.schema("user_id bigint, movie_id bigint, rating int, split string").parquet(f"{out}/split")
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    B.held_out_likes(train, test).write.parquet(f"{out}/held_out")
    held = spark.read.schema("user_id bigint, movie_id bigint").parquet(f"{out}/held_out")
    S.strong_similarity(train).write.parquet(f"{out}/pairs")
    sims = spark.read.schema("movie1 bigint, movie2 bigint, score double, num_pairs bigint").parquet(f"{out}/pairs")
    listed = recommendations(train.join(held.select("user_id").distinct(), "user_id", "left_semi"), sims=sims)
    found = listed.join(held, ["user_id", "movie_id"]).withColumnRenamed("rank", "position")
    return B.hits_at(held, {"similarity_hits": found, "popularity_hits": B.popularity_positions(train, held)})


def approx_similar_movies_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's approximate partners, and how many of them are in its exact top ten.

    One row per movie with an exact list: the approximate partners, best first, the exact list's length, and the
    partners found in it.
    """
    # Both tables leave out the same movies, so these are found once.
    reach = S.movies_in_reach(S.liked_ratings(tables.ratings(spark, data_dir)), S.MIN_PAIRS)
    exact = similar_movies_all(spark, data_dir, reach).groupBy("movie_id").agg(F.collect_set("neighbour_id").alias("_exact"))
    found = approx_similar_movies(spark, data_dir, reach).groupBy("movie_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id"))), lambda x: x.neighbour_id).alias("neighbours"))
    neighbours = F.coalesce("neighbours", F.array().cast("array<bigint>"))
    return exact.join(found, "movie_id", "left").select(
        "movie_id", neighbours.alias("neighbours"), F.size("_exact").cast("bigint").alias("n_exact"),
        F.size(F.array_intersect("_exact", neighbours)).cast("bigint").alias("n_found"))
