"""Approximate rating and word statistics from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import approx as A
from cinelens.sources import tables


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters (non-NULL users) of every rated movie, from per-movie HLL sketches."""
    return A.distinct_raters_per_movie(tables.ratings(spark, data_dir))


def approx_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact raw row count and the HLL estimate of distinct (user, movie, rating) triples."""
    return A.rating_totals(tables.ratings(spark, data_dir))


def approx_movie_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-rated movies with estimated raw counts, from a frequent-items sketch."""
    return A.movie_popularity_top(tables.ratings(spark, data_dir), 100)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent ASCII words of the book text with estimated counts."""
    return A.top_words(tables.load_table(spark, data_dir, "book_lines"), 100)
