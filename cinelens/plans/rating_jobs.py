"""Rating profile jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over the tables (registered as
views by name); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.operators import ratings as R
from cinelens.sources import storage
from cinelens.sources import tables
from cinelens.sources.schemas import RATINGS

TRIPLES_SQL = """
  SELECT DISTINCT user_id, movie_id, rating FROM movie_ratings WHERE user_id IS NOT NULL
"""
SPLIT_LABEL_SQL = """
  CASE WHEN CAST('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id, rating)), 1, 8) AS BIGINT)
            < 3221225472 THEN 'train' ELSE 'test' END
"""

DISTINCT_RATINGS_SQL = TRIPLES_SQL
RATING_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM movie_ratings) AS n_total,
       (SELECT count(*) FROM ({TRIPLES_SQL})) AS n_distinct
"""
RATING_HISTOGRAM_SQL = f"SELECT rating, count(*) AS n FROM ({TRIPLES_SQL}) GROUP BY rating"
RAW_RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM movie_ratings GROUP BY rating"
RATINGS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n FROM ({TRIPLES_SQL}) GROUP BY user_id ORDER BY n DESC, user_id
"""
RATINGS_PER_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS n FROM ({TRIPLES_SQL}) GROUP BY movie_id
ORDER BY n DESC, movie_id NULLS LAST
"""
TRAIN_TEST_SPLIT_SQL = f"SELECT user_id, movie_id, rating, {SPLIT_LABEL_SQL} AS split FROM ({TRIPLES_SQL})"
SPLIT_SIZES_SQL = f"SELECT split, count(*) AS n FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split"
SPLIT_RATING_HISTOGRAM_SQL = f"""
SELECT split, rating, count(*) AS n FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split, rating
"""
DROP_NULL_USERS_SQL = "SELECT * FROM movie_ratings WHERE user_id IS NOT NULL"
RATING_PROFILE_SQL = f"""
WITH t AS ({TRAIN_TEST_SPLIT_SQL})
SELECT 'total' AS measure, CAST(NULL AS BIGINT) AS key, count(*) AS n FROM movie_ratings
UNION ALL SELECT 'distinct', NULL, count(*) FROM t
UNION ALL SELECT split, NULL, count(*) FROM t GROUP BY split
UNION ALL SELECT 'per_rating', rating, count(*) FROM t GROUP BY rating
UNION ALL SELECT 'per_user', user_id, count(*) FROM t GROUP BY user_id
UNION ALL SELECT 'per_movie', movie_id, count(*) FROM t GROUP BY movie_id
"""
RATER_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CASE
    WHEN regexp_full_match(ts, '[0-9]+') THEN make_timestamp(CAST(ts AS BIGINT) * 1000000)
    WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(ts AS TIMESTAMP) END) AS DATE) AS month
  FROM movie_ratings WHERE user_id IS NOT NULL),
first AS (SELECT user_id, min(month) AS cohort FROM seen WHERE month IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS month_no, count(*) AS active, any_value(cohort_size) AS cohort_size
FROM seen JOIN first USING (user_id) JOIN sizes USING (cohort) WHERE month IS NOT NULL GROUP BY ALL
"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, movie, rating) triples of rows with a user."""
    return R.distinct_ratings(tables.ratings(spark, data_dir))


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row count and distinct triple count, in one row."""
    return R.rating_totals(tables.ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples per rating value."""
    return R.rating_histogram(tables.ratings(spark, data_dir))


def raw_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows per rating value."""
    return R.raw_rating_histogram(tables.ratings(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples per user, largest first."""
    return R.ratings_per_user(tables.ratings(spark, data_dir))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples per movie id, largest first, NULL id last."""
    return R.ratings_per_movie(tables.ratings(spark, data_dir))


def drop_null_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that have a user, columns unchanged."""
    return R.drop_null_users(tables.ratings(spark, data_dir))


def write_split(split_triples: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the train and test triples as two Parquet tables under ``out_dir``.

    One pass writes both: the output is partitioned by the split label, and each
    label folder is a table of its own.
    """
    split_triples.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    return f"{out_dir}/split=train", f"{out_dir}/split=test"


def read_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written train and test tables as one labelled table."""
    return spark.read.schema("user_id bigint, movie_id bigint, rating int, split string").parquet(out_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled triples, written as a train and a test table and read back."""
    triples = R.train_test_split(R.distinct_ratings(tables.ratings(spark, data_dir)))
    out = storage.job_dir(spark, "train_test_split")
    write_split(triples, out)
    return read_split(spark, out)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples in the train and in the test split."""
    return R.split_sizes(R.train_test_split(R.distinct_ratings(tables.ratings(spark, data_dir))))


def split_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples per (split, rating)."""
    return R.split_rating_histogram(
        R.train_test_split(R.distinct_ratings(tables.ratings(spark, data_dir))))


def rating_profile_from(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Write the split triples and the profile counts under ``out_dir``; return the counts.

    The distinct triples are materialised once (as the two split tables) and
    every count is computed from that written table, so the input is scanned
    and deduplicated once.
    """
    triples = R.train_test_split(R.distinct_ratings(ratings))
    write_split(triples, f"{out_dir}/split")
    written = read_split(spark, f"{out_dir}/split")
    total = ratings.agg(F.lit("total").alias("measure"), F.lit(None).cast("bigint").alias("key"),
                        F.count(F.lit(1)).alias("n"))
    profile = total.unionByName(R.profile_counts(written))
    profile.write.mode("errorifexists").parquet(f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating profile job: declared-schema ratings in, split tables and counts out."""
    ratings = tables.declared(spark, data_dir, "movie_ratings", RATINGS)
    return rating_profile_from(spark, ratings, storage.job_dir(spark, "rating_profile"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting month still rate movies in the months that follow."""
    return R.retention(tables.ratings(spark, data_dir))
