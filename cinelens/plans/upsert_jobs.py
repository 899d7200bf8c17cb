"""Jobs keeping a keyed table of each user's current rating of each movie."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators.upsert import merge
from cinelens.sources import storage
from cinelens.sources import tables


class CurrentRatings:
    """A keyed current-ratings table stored in ``table_dir`` as immutable parts.

    A merge appends the batch's own winners per key as one part, so it costs a
    write proportional to the batch, not to the table.  Because the winner is
    a maximum (associative, commutative, idempotent), the table is the winner
    per key over all parts; every ``compact_every`` merges the parts are
    reduced into one.  Numbered ``_STATE`` files list the committed parts and merged batch
    ids; a new one is created atomically once a part is complete.  A batch id seen
    before is skipped, so re-running a batch or resuming after a stop neither
    loses nor double-applies rows (a repeated merge would be harmless anyway).
    """

    def __init__(self, spark: SparkSession, table_dir: str, compact_every: int = 8):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.compact_every = compact_every

    def _state(self) -> dict:
        text = storage.read_pointer(self.spark, self.table_dir, "_STATE")
        return json.loads(text) if text else {"parts": [], "batches": []}

    def _reduce(self, parts: list[str]) -> DataFrame | None:
        if not parts:
            return None
        if len(parts) == 1:
            # A part (or a compacted base) already holds one winner per key.
            return self.spark.read.parquet(parts[0])
        return merge(None, self.spark.read.parquet(*parts))

    def table(self) -> DataFrame | None:
        return self._reduce(self._state()["parts"])

    def merged_batches(self) -> list[str]:
        return list(self._state()["batches"])

    def merge_batch(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` unless ``batch_id`` was merged before; returns whether it ran."""
        state = self._state()
        if batch_id in state["batches"]:
            return False
        # A fresh folder per attempt: an attempt cut short leaves an orphan
        # folder that no state file names, and nothing is overwritten.
        attempt = f"{len(state['batches']):06d}-{uuid.uuid4().hex}"
        part = f"{self.table_dir}/parts/p-{attempt}"
        merge(None, batch).write.mode("errorifexists").parquet(part)
        parts = state["parts"] + [part]
        if len(parts) > self.compact_every:
            base = f"{self.table_dir}/base/c-{attempt}"
            self._reduce(parts).write.mode("errorifexists").parquet(base)
            parts = [base]
        storage.write_pointer(self.spark, self.table_dir, "_STATE",
                                json.dumps({"parts": parts, "batches": state["batches"] + [batch_id]}))
        return True


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ratings table, as one batch, into a fresh current-ratings table."""
    store = CurrentRatings(spark, storage.job_dir(spark, "latest_ratings"))
    store.merge_batch(tables.ratings(spark, data_dir), "movie_ratings")
    return store.table()


RATING_TIME_SQL = """
  CASE WHEN regexp_full_match(ts, '[0-9]+') THEN TRY_CAST(ts AS BIGINT)
       WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(epoch(TRY_STRPTIME(ts, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END
"""
LATEST_RATINGS_UPSERT_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
            ORDER BY t IS NOT NULL DESC, t DESC, rating DESC NULLS LAST, ts DESC NULLS LAST) AS rn
  FROM (SELECT *, {RATING_TIME_SQL} AS t FROM movie_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL))
WHERE rn = 1
"""
