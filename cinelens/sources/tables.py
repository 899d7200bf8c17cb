"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<data_dir>/<name>.parquet``.

    Nothing is read until an action; Catalyst prunes the columns a job uses and
    pushes its filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_ratings")


def declared(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table read under a declared schema: columns are resolved by name, never inferred."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_titles")
