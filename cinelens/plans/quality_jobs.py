"""Ratings quality jobs: binding to the record type and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import validation as V
from cinelens.sources import storage
from cinelens.sources import tables
from cinelens.sources.readers import conform
from cinelens.sources.schemas import RATINGS

VALIDATE_RATINGS_SQL = """
SELECT *, reason IS NULL AS valid FROM (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN user_id IS NULL THEN 'missing_user'
              WHEN movie_id IS NULL THEN 'missing_movie'
              WHEN rating IS NULL THEN 'missing_rating'
              WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END AS reason
  FROM movie_ratings)
"""
VALIDATE_RATINGS_SQL = f"SELECT user_id, movie_id, rating, ts, valid, reason FROM ({VALIDATE_RATINGS_SQL})"
CONFORM_RATINGS_SQL = "SELECT user_id, movie_id, rating, ts FROM movie_ratings"


def conform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table bound to the rating record type (fails if a field is missing)."""
    return conform(tables.ratings(spark, data_dir), RATINGS)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows; the usable and quarantined tables and reason counts are written too."""
    labelled = V.validate(tables.ratings(spark, data_dir))
    paths = V.write_validated(labelled, storage.job_dir(spark, "validate_ratings"))
    return (spark.read.schema(labelled.schema).parquet(paths["ratings"].rsplit("/", 1)[0])
            .select("user_id", "movie_id", "rating", "ts", "valid", "reason"))
