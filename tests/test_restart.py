"""Restart behaviour of the writing jobs: replays are skipped, failures resume cleanly."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelens.operators import upsert as UP
from cinelens.plans import refresh
from cinelens.plans.upsert_jobs import CurrentRatings
from cinelens.sources import storage, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_swaps_the_live_version(spark):
    base = tempfile.mkdtemp(prefix="publish-")
    first = storage.publish(spark.createDataFrame([(1,)], "x int"), base)
    assert storage.current(spark, base) == first
    second = storage.publish(spark.createDataFrame([(2,)], "x int"), base)
    assert storage.current(spark, base) == second and first != second
    assert _rows(storage.read_current(spark, base)) == [(2,)]


def test_current_ratings_skip_a_replayed_batch(spark, small_dir):
    ratings = tables.ratings(spark, small_dir)
    a = ratings.where(F.pmod(F.xxhash64(*ratings.columns), F.lit(2)) == 0)
    b = ratings.where(F.pmod(F.xxhash64(*ratings.columns), F.lit(2)) == 1)
    store = CurrentRatings(spark, tempfile.mkdtemp(prefix="current-"))
    assert store.merge_batch(a, "a") and store.merge_batch(b, "b")
    assert not store.merge_batch(a, "a")
    assert store.merged_batches() == ["a", "b"]
    assert _rows(store.table()) == _rows(UP.merge(None, ratings))


def test_refresh_resumes_after_a_failed_step(spark, small_dir, monkeypatch):
    ratings = tables.ratings(spark, small_dir)
    base = tempfile.mkdtemp(prefix="refresh-")
    calls = {"n": 0}
    real = refresh.rating_profile_from

    def failing_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(refresh, "rating_profile_from", failing_once)
    with pytest.raises(RuntimeError):
        refresh.refresh_run(spark, ratings, base, "night-1")
    done = {f for f in os.listdir(f"{base}/runs/night-1") if f.startswith("_DONE_")}
    assert done == {"_DONE_validate", "_DONE_merge", "_DONE_neighbours"}
    resumed = refresh.refresh_run(spark, ratings, base, "night-1")
    assert calls["n"] == 2
    store = CurrentRatings(spark, f"{base}/current")
    assert store.merged_batches() == ["night-1"]
    again = refresh.refresh_run(spark, ratings, base, "night-1")
    assert _rows(again) == _rows(resumed)
    assert store.merged_batches() == ["night-1"]


def test_changelog_result_table_compacts_and_skips_replays(spark):
    from cinelens.streaming.results import KeyedResultTable
    table = KeyedResultTable(spark, tempfile.mkdtemp(prefix="result-"), ["k"], compact_every=2)
    schema = "k int, n bigint"
    batches = [[(1, 1), (None, 5)], [(2, 1)], [(1, 3)], [(None, 6), (3, None)], [(2, 2)]]
    for i, rows in enumerate(batches):
        table.replace_keys(spark.createDataFrame(rows, schema), i)
    table.replace_keys(spark.createDataFrame([(1, 100)], schema), 2)  # a replayed batch id
    got = sorted((tuple(r) for r in table.read().collect()), key=repr)
    assert got == sorted([(1, 3), (2, 2), (None, 6), (3, None)], key=repr)
    assert table.committed_batch() == 4


def test_current_ratings_compaction_keeps_the_winners(spark, small_dir):
    ratings = tables.ratings(spark, small_dir)
    store = CurrentRatings(spark, tempfile.mkdtemp(prefix="current-"), compact_every=2)
    for i in range(5):
        store.merge_batch(ratings.where(F.pmod(F.xxhash64(*ratings.columns), F.lit(5)) == i), f"b{i}")
    assert len(store._state()["parts"]) <= 3
    assert _rows(store.table()) == _rows(UP.merge(None, ratings))
