"""Streaming jobs over a data folder: each streams its table's files into a result table.

A fresh job folder (checkpoint, state and result) is taken per call; a
scheduled deployment passes the same folder to the functions of
:mod:`cinelens.streaming.jobs` on every run to resume incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.sources import storage
from cinelens.plans.rating_jobs import RAW_RATING_HISTOGRAM_SQL
from cinelens.plans.similarity_jobs import ITEM_SIMILARITY_SQL
from cinelens.plans.summary_jobs import MIN_TEMPERATURE_BY_STATION_SQL, TOTAL_SPEND_BY_CUSTOMER_SQL
from cinelens.plans.text_jobs import BOOK_WORD_COUNT_SQL
from cinelens.plans.upsert_jobs import RATING_TIME_SQL
from cinelens.sources.tables import table_path
from cinelens.streaming import jobs as J
from cinelens.streaming.similarity import stream_similarity_update

STREAMING_RATING_HISTOGRAM_SQL = RAW_RATING_HISTOGRAM_SQL
STREAMING_MOVIE_POPULARITY_SQL = """
SELECT movie_id, count(*) AS n FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
STREAMING_WORD_COUNT_SQL = BOOK_WORD_COUNT_SQL
STREAMING_STATION_MINIMUM_SQL = MIN_TEMPERATURE_BY_STATION_SQL
STREAMING_CUSTOMER_SPEND_SQL = TOTAL_SPEND_BY_CUSTOMER_SQL
STREAMING_RATINGS_PER_DAY_SQL = f"""
SELECT CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE rating > 3) AS liked
FROM (SELECT rating, {RATING_TIME_SQL} AS t FROM movie_ratings) WHERE t IS NOT NULL GROUP BY 1
"""
STREAMING_SIMILARITY_UPDATE_SQL = ITEM_SIMILARITY_SQL


def _out(spark: SparkSession, name: str) -> str:
    return storage.job_dir(spark, name)


def streaming_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per rating value, kept current over the streamed ratings."""
    return J.stream_rating_histogram(spark, table_path(data_dir, "movie_ratings"),
                                     _out(spark, "streaming_rating_histogram"))


def streaming_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per movie, kept current over the streamed ratings."""
    return J.stream_movie_popularity(spark, table_path(data_dir, "movie_ratings"),
                                     _out(spark, "streaming_movie_popularity"))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies, kept current over streamed book lines."""
    return J.stream_word_count(spark, table_path(data_dir, "book_lines"), _out(spark, "streaming_word_count"))


def streaming_station_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station, kept current over streamed readings."""
    return J.stream_station_minimum(spark, table_path(data_dir, "station_readings"),
                                    _out(spark, "streaming_station_minimum"))


def streaming_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact spend per customer, kept current over streamed purchase lines."""
    return J.stream_customer_spend(spark, table_path(data_dir, "customer_orders"),
                                   _out(spark, "streaming_customer_spend"))


def streaming_ratings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and liked rows per UTC day of rating time, late rows in their own day."""
    return J.stream_ratings_per_day(spark, table_path(data_dir, "movie_ratings"),
                                    _out(spark, "streaming_ratings_per_day"))


def streaming_similarity_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-pairs similarity table, kept current as ratings stream in."""
    return stream_similarity_update(spark, table_path(data_dir, "movie_ratings"),
                                    _out(spark, "streaming_similarity_update"))
