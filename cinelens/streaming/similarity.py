"""Keep the all-pairs movie similarity current while new ratings stream in.

Liked rows are the only rows that pair, so the state is (a) the liked rows seen
so far, as weighted (user, movie, rating) triples kept per micro-batch in
append-only Parquet folders, dealt to buckets by a hash of the user, and (b) the pair
sums ``sxy, sxx, syy, num_pairs`` as a list of delta tables.  A micro-batch of
new liked rows ``N`` adds the pairs of ``N`` with the history ``H`` of the same
users (a salted join on the user) and the pairs within ``N``; both are summed
per movie pair into one new delta.  Sums add, so the pair table is the sum of
the deltas, and the scores are computed from it on read.  Deltas are compacted
into one table every ``compact_every`` batches.  A batch reads only the history
buckets of its own users, so a small batch reads a small part of the history.

Numbered ``_STATE`` files list the committed history and delta folders and the
last batch id; a new one is created atomically after a batch's folders are complete; a
replayed batch id is skipped, so a restart neither loses nor double-counts
pairs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.functions.expressions import cosine
from cinelens.operators import similarity as S
from cinelens.operators.skew import salted_join, self_join, tasks_for
from cinelens.sources import storage
from cinelens.sources.schemas import RATINGS
from cinelens.streaming.jobs import read_stream

SUM_COLUMNS = ["sxy", "sxx", "syy", "num_pairs"]
# Parts that the history of liked rows is kept in, by a hash of the user.
HISTORY_BUCKETS = 64
HISTORY = "user_id bigint, movie_id bigint, rating int, w bigint, batch string, bucket int"


def _liked(rows: DataFrame) -> DataFrame:
    """Liked rows of a batch as weighted triples (identical rows pair identically)."""
    return S.weighted_triples(S.liked_ratings(rows))


def _sums(pairs: DataFrame, count: int) -> DataFrame:
    """Sums per movie pair; the ``count`` pairs, at most, are dealt by their movies first, as few users of a task share one."""
    x = F.col("x").cast("bigint")
    y = F.col("y").cast("bigint")
    w = F.col("w")
    return (pairs.repartition(tasks_for(pairs, count), "movie1", "movie2").groupBy("movie1", "movie2")
            .agg(F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"), F.sum(w * y * y).alias("syy"),
                 F.sum(w).alias("num_pairs")))


def new_pair_sums(new: DataFrame, history: DataFrame | None) -> DataFrame:
    """Pair sums contributed by the new liked triples (with history and among themselves)."""
    within, count = self_join(new, "user_id", F.col("p.movie_id") < F.col("b.movie_id"), lambda triples: triples)
    pairs = within.select(F.col("p_movie_id").alias("movie1"), F.col("b_movie_id").alias("movie2"),
                          F.col("p_rating").alias("x"), F.col("b_rating").alias("y"),
                          (F.col("p_w") * F.col("b_w")).alias("w"))
    if history is not None:
        # The history is the large side: it is probed and salted by its own per-user
        # counts, and a heavy user's few new triples are replicated per salt.
        crossed = salted_join(history, new, "user_id", F.col("p.movie_id") != F.col("b.movie_id"))
        p_first = F.col("p_movie_id") < F.col("b_movie_id")
        pairs = pairs.unionByName(crossed.select(
            F.least("p_movie_id", "b_movie_id").alias("movie1"),
            F.greatest("p_movie_id", "b_movie_id").alias("movie2"),
            F.when(p_first, F.col("p_rating")).otherwise(F.col("b_rating")).alias("x"),
            F.when(p_first, F.col("b_rating")).otherwise(F.col("p_rating")).alias("y"),
            (F.col("p_w") * F.col("b_w")).alias("w")))
        earlier, later = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(n)) for rows, n in ((history, "_earlier"), (new, "_later")))
        count += earlier.join(later, "user_id").agg(F.sum(F.col("_earlier") * F.col("_later"))).first()[0] or 0
    return _sums(pairs, count)


class SimilarityState:
    def __init__(self, spark: SparkSession, state_dir: str, compact_every: int = 8):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.compact_every = compact_every

    def _state(self) -> dict:
        text = storage.read_pointer(self.spark, self.dir, "_STATE")
        return json.loads(text) if text else {"batch_id": -1, "history": [], "deltas": []}

    def _read(self, paths: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*paths) if paths else None

    def pair_sums(self, state: dict | None = None) -> DataFrame | None:
        paths = (state or self._state())["deltas"]
        deltas = self._read(paths)
        # A delta has one row per pair, so a single one is the table of sums as it is.
        if len(paths) < 2:
            return deltas
        return deltas.groupBy("movie1", "movie2").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])

    def similarity(self) -> DataFrame:
        sums = self.pair_sums()
        if sums is None:
            return self.spark.createDataFrame([], "movie1 bigint, movie2 bigint, score double, num_pairs bigint")
        return sums.select("movie1", "movie2", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
                           F.col("num_pairs").cast("bigint").alias("num_pairs"))

    def history_of(self, new: DataFrame, state: dict | None = None) -> DataFrame | None:
        """The earlier liked triples in the buckets that the users of ``new`` fall in."""
        paths = (state or self._state())["history"]
        if not paths:
            return None
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        return self._triples(paths).where(F.col("bucket").isin(buckets))

    def _triples(self, paths: list[str]) -> DataFrame:
        """Liked triples of the given batches; ``batch`` and ``bucket`` are the names of their folders."""
        return self.spark.read.schema(HISTORY).option("basePath", f"{self.dir}/history").parquet(*paths).drop("batch")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state()
        if batch_id <= state["batch_id"]:
            return
        attempt = uuid.uuid4().hex
        new_path = f"{self.dir}/history/batch={batch_id:09d}-{attempt}"
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(HISTORY_BUCKETS)).cast("int")
        (_liked(batch).withColumn("bucket", bucket).repartition("bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(new_path))
        new = self._triples([new_path])
        delta_path = f"{self.dir}/deltas/b-{batch_id:09d}-{attempt}"
        new_pair_sums(new, self.history_of(new, state)).write.mode("errorifexists").parquet(delta_path)
        deltas = state["deltas"] + [delta_path]
        if len(deltas) > self.compact_every:
            compact_path = f"{self.dir}/deltas/c-{batch_id:09d}-{attempt}"
            self.pair_sums({"deltas": deltas}).write.mode("errorifexists").parquet(compact_path)
            deltas = [compact_path]
        storage.write_pointer(self.spark, self.dir, "_STATE", json.dumps(
            {"batch_id": batch_id, "history": state["history"] + [new_path], "deltas": deltas}))


def stream_similarity_update(spark: SparkSession, source: str, out_dir: str,
                             files_per_batch: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Fold every available rating file into the similarity state; returns the pair table."""
    state = SimilarityState(spark, f"{out_dir}/state")
    rows = read_stream(spark, source, RATINGS, files_per_batch)
    query = (rows.writeStream.foreachBatch(state.apply)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return state.similarity()
