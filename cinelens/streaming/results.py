"""Result tables that streaming queries keep current, exactly once per micro-batch.

A ``KeyedResultTable`` is an append-only changelog: each micro-batch appends
the new values of the keys it changed, tagged with its batch id, as one
immutable Parquet folder.  Reading takes, per key, the values of the latest
batch (``max_by`` per value column, a hash aggregate combined map-side), so a
batch costs a write proportional to the keys it changed, not to the whole
table.  Every ``compact_every`` batches the parts are folded into a new base.

Numbered ``_STATE`` files name the committed folders and the last batch id;
a new one is created atomically after a batch's folder is complete.  A batch id at or
below the committed one is skipped, so a micro-batch replayed after a restart
is not applied twice, and an attempt cut short leaves only a folder that no
state names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.sources import storage

BATCH = "_batch"


class KeyedResultTable:
    def __init__(self, spark: SparkSession, table_dir: str, keys: list[str], compact_every: int = 16):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def _state(self) -> dict:
        text = storage.read_pointer(self.spark, self.table_dir, "_STATE")
        return json.loads(text) if text else {"batch_id": -1, "parts": []}

    def committed_batch(self) -> int:
        return int(self._state()["batch_id"])

    def _latest(self, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        log = self.spark.read.parquet(*paths)
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        return (log.groupBy(*self.keys)
                .agg(*[F.max_by(c, BATCH).alias(c) for c in values], F.max(BATCH).alias(BATCH)))

    def read(self) -> DataFrame | None:
        latest = self._latest(self._state()["parts"])
        return None if latest is None else latest.drop(BATCH)

    def replace_keys(self, updates: DataFrame, batch_id: int) -> None:
        """Record the new values of the keys in ``updates`` (NULL is a key like any other)."""
        state = self._state()
        if batch_id <= int(state["batch_id"]):
            return
        attempt = uuid.uuid4().hex
        part = f"{self.table_dir}/parts/b-{batch_id:09d}-{attempt}"
        updates.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(part)
        parts = state["parts"] + [part]
        if len(parts) > self.compact_every:
            base = f"{self.table_dir}/base/c-{batch_id:09d}-{attempt}"
            self._latest(parts).write.mode("errorifexists").parquet(base)
            parts = [base]
        storage.write_pointer(self.spark, self.table_dir, "_STATE",
                                json.dumps({"batch_id": batch_id, "parts": parts}))
