"""The nightly refresh: validate new ratings, merge them into the current-ratings
table, rebuild the similar-movie neighbour table and write the profile counts.

Each step writes into a fresh attempt folder under the run's folder and, once
its output is complete, records that folder in a ``_DONE_<step>`` marker.
Re-running the same run id skips finished steps and reads their recorded
outputs; the merge skips a batch id it has seen; the neighbour table is
replaced by an atomic pointer swap.  A run restarted after a failure therefore
resumes without duplicate writes, and an interrupted attempt leaves only an
unreferenced folder behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import validation as V
from cinelens.sources import storage
from cinelens.plans.rating_jobs import rating_profile_from
from cinelens.plans.similarity_jobs import keyed_by_movie, neighbour_table, pair_scores_sql, top_neighbours_sql
from cinelens.plans.upsert_jobs import RATING_TIME_SQL, CurrentRatings
from cinelens.sources import tables


#: What a refresh reads of the labelled ratings; declared, so a night without valid rows reads as an empty table.
LABELLED = "user_id bigint, movie_id bigint, rating int, ts string, valid boolean"


def _marker(run_dir: str, step: str) -> str:
    return f"{run_dir}/_DONE_{step}"


def _run_step(spark: SparkSession, run_dir: str, step: str, body) -> str:
    """Run ``body(out_dir)`` once per run id; returns the output folder of the finished step."""
    recorded = storage.read_text_file(spark, _marker(run_dir, step))
    if recorded:
        return recorded.strip()
    out_dir = f"{run_dir}/{step}/{uuid.uuid4().hex}"
    body(out_dir)
    storage.write_text_file(spark, _marker(run_dir, step), out_dir)
    return out_dir


def refresh_run(spark: SparkSession, new_ratings: DataFrame, base_dir: str, run_id: str) -> DataFrame:
    """Run (or resume) refresh ``run_id`` over ``new_ratings``; returns the neighbour table."""
    base_dir = base_dir.rstrip("/")
    run_dir = f"{base_dir}/runs/{run_id}"
    store = CurrentRatings(spark, f"{base_dir}/current")
    neighbours_dir = f"{base_dir}/neighbours"

    validated = _run_step(spark, run_dir, "validate",
                          lambda out: V.write_validated(V.validate(new_ratings), out))

    def merge(out: str) -> None:
        valid = spark.read.schema(LABELLED).parquet(f"{validated}/labelled").where("valid")
        store.merge_batch(valid.select("user_id", "movie_id", "rating", "ts"), run_id)

    _run_step(spark, run_dir, "merge", merge)
    current = store.table()

    def publish(out: str) -> None:
        live = storage.current(spark, neighbours_dir) or ""
        if not live.startswith(f"{neighbours_dir}/v-{run_id}-"):
            storage.publish(keyed_by_movie(neighbour_table(current)), neighbours_dir, label=f"{run_id}-")

    _run_step(spark, run_dir, "neighbours", publish)
    _run_step(spark, run_dir, "profile", lambda out: rating_profile_from(spark, current, out))
    return storage.read_current(spark, neighbours_dir)


def rating_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of an empty store with the whole ratings table as the night's batch."""
    base = storage.job_dir(spark, "rating_refresh")
    return refresh_run(spark, tables.ratings(spark, data_dir), base, "movie_ratings") \
        .select("movie_id", "rank", "neighbour_id", "score", "num_pairs")


CURRENT_ROWS_SQL = f"""
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
              ORDER BY t IS NOT NULL DESC, t DESC, rating DESC) AS rn
    FROM (SELECT *, {RATING_TIME_SQL} AS t FROM movie_ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5))
  WHERE rn = 1 AND rating > 3
"""
RATING_REFRESH_RUN_SQL = top_neighbours_sql(pair_scores_sql(CURRENT_ROWS_SQL))
