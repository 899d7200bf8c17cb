"""Row validation of ratings: usable rows versus quarantined rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RATING = 1
MAX_RATING = 5

# Checks in the order they are applied; a row is tagged with the first that fails.
REASONS = ["missing_user", "missing_movie", "missing_rating", "rating_out_of_range"]


def rejection_reason() -> F.Column:
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("movie_id").isNull(), F.lit("missing_movie"))
            .when(F.col("rating").isNull(), F.lit("missing_rating"))
            .when(~F.col("rating").between(MIN_RATING, MAX_RATING), F.lit("rating_out_of_range")))


def validate(ratings: DataFrame) -> DataFrame:
    """Input columns plus ``valid`` and ``reason`` (NULL when every check passes)."""
    return (ratings.withColumn("reason", rejection_reason())
            .withColumn("valid", F.col("reason").isNull())
            .select(*ratings.columns, "valid", "reason"))


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Rows passing every check, input columns only (a pure filter, pushed to the scan)."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                         & F.col("rating").between(MIN_RATING, MAX_RATING))


def reason_counts(validated: DataFrame) -> DataFrame:
    return (validated.where(~F.col("valid")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n")))


def write_validated(validated: DataFrame, out_dir: str) -> dict[str, str]:
    """Write usable rows, quarantined rows (with reason) and counts per reason.

    The labelled rows are written once, partitioned by ``valid``; the two
    partitions are the ratings table and the quarantine table, and the counts
    are computed from the written quarantine rows, not by re-running the input.
    """
    spark = validated.sparkSession
    labelled = f"{out_dir}/labelled"
    validated.write.mode("errorifexists").partitionBy("valid").parquet(labelled)
    reason_counts(spark.read.schema(validated.schema).parquet(labelled)).write.mode("errorifexists").parquet(f"{out_dir}/reason_counts")
    return {"ratings": f"{labelled}/valid=true", "quarantine": f"{labelled}/valid=false",
            "reason_counts": f"{out_dir}/reason_counts"}
