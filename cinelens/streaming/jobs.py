"""Running aggregates over inputs that arrive as files, with Structured Streaming.

Each job reads its input folder (or a single Parquet file) as a file stream,
keeps the running aggregate in Spark's checkpointed state store, and emits the
changed keys of every micro-batch in update mode into a
:class:`~cinelens.streaming.results.KeyedResultTable`.  Progress (source
offsets and state) lives in the checkpoint under the job's folder, so a job
stopped and started again resumes where it stopped; the result table skips
micro-batches it already committed, so none is counted twice.

``run`` drives a query with ``availableNow``: it processes every file present
when it starts, in micro-batches, and stops.  Scheduling it repeatedly gives an
incremental pipeline; a long-running deployment can pass another trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelens.functions.expressions import SECONDS_PER_DAY, rating_time
from cinelens.operators.text import ASCII_WORD, tokenize
from cinelens.sources.schemas import BOOK_LINES, PURCHASES, RATINGS, STATION_READINGS
from cinelens.streaming.results import KeyedResultTable



def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    if os.path.isfile(path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(stream_path(path))


def run(aggregate: DataFrame, out_dir: str, keys: list[str], trigger: dict | None = None) -> DataFrame:
    """Run ``aggregate`` into the keyed result table under ``out_dir``; returns the table."""
    spark = aggregate.sparkSession
    table = KeyedResultTable(spark, f"{out_dir}/result", keys)
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.replace_keys(batch, batch_id))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    result = table.read()
    if result is None:
        result = spark.createDataFrame([], aggregate.schema)
    return result


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def movie_popularity(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))


def word_count(lines: DataFrame) -> DataFrame:
    return tokenize(lines, ASCII_WORD).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def station_minimum(readings: DataFrame, measure: str = "TMIN") -> DataFrame:
    return (readings.where(F.col("measure") == F.lit(measure)).groupBy("station_id")
            .agg(F.min("temperature").alias("min_temperature")))


def customer_spend(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("customer_id")
            .agg(F.sum(F.col("amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_spend")))


def ratings_per_day(ratings: DataFrame) -> DataFrame:
    """Rows and liked rows per UTC day of rating time, however late a row arrives.

    There is no watermark: the state is one row per calendar day, so it stays
    small without dropping any, and no row is ever too late to be counted.
    """
    seconds = rating_time(F.col("ts"))
    day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    return (ratings.where(seconds.isNotNull()).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") > 3).alias("liked")))


def stream_rating_histogram(spark: SparkSession, source: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    return run(rating_histogram(read_stream(spark, source, RATINGS, files_per_batch)), out_dir, ["rating"])


def stream_movie_popularity(spark: SparkSession, source: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    return run(movie_popularity(read_stream(spark, source, RATINGS, files_per_batch)), out_dir, ["movie_id"])


def stream_word_count(spark: SparkSession, source: str, out_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    return run(word_count(read_stream(spark, source, BOOK_LINES, files_per_batch)), out_dir, ["word"])


def stream_station_minimum(spark: SparkSession, source: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    return run(station_minimum(read_stream(spark, source, STATION_READINGS, files_per_batch)), out_dir,
               ["station_id"])


def stream_customer_spend(spark: SparkSession, source: str, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    return run(customer_spend(read_stream(spark, source, PURCHASES, files_per_batch)), out_dir, ["customer_id"])


def stream_ratings_per_day(spark: SparkSession, source: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    return run(ratings_per_day(read_stream(spark, source, RATINGS, files_per_batch)), out_dir, ["day"])
