"""The paths taken only at large scale, forced on small tables by lowering their bounds."""

import re

import numpy as np
import pyarrow as pa
from cinelens.operators import similarity as S
from cinelens.operators import skew
from cinelens.operators import upsert
from cinelens.plans import similarity_jobs as sj
from cinelens.sources import tables
from cinelens.streaming.similarity import SimilarityState, new_pair_sums

from oracle import same_rows
from test_plans import plan_text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_too_many_heavy_users_take_the_checkpointed_salted_join(spark, small_dir, monkeypatch):
    ratings = tables.ratings(spark, small_dir)
    want = _rows(S.item_similarity(ratings))
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    assert _rows(S.item_similarity(ratings, chunk=2)) == want
    assert _rows(S.co_rating_pairs(ratings, chunk=2)) == _rows(S.co_rating_pairs(ratings))


def test_large_pair_tables_are_joined_by_shuffle(spark, sf_dir, monkeypatch):
    ratings = tables.ratings(spark, sf_dir)
    sims = S.item_similarity(ratings)
    monkeypatch.setattr(sj, "BROADCAST_EDGE_ROWS", 0)
    shuffled = _rows(sj.recommendations(ratings, sims=sims))
    monkeypatch.setattr(sj, "BROADCAST_EDGE_ROWS", 10**9)
    broadcast = _rows(sj.recommendations(ratings, sims=sims))
    assert shuffled and len(shuffled) == len(broadcast)
    for a, b in zip(shuffled, broadcast):
        # Sums of floating scores may differ in the last bit with the summation order.
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9


def test_recommendations_by_shuffle_match_sql(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(sj, "BROADCAST_EDGE_ROWS", 0)
    same_rows(sj.user_recommendations(spark, sf_dir), sj.USER_RECOMMENDATIONS_SQL, sf_dir)


def test_heavy_users_get_the_same_recommendations(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(sj, "HEAVY_USER_ROWS", 12)
    same_rows(sj.user_recommendations(spark, sf_dir), sj.USER_RECOMMENDATIONS_SQL, sf_dir)


def test_strong_pairs_are_whole_and_formed_among_movies_in_reach_only(spark, sf_dir):
    ratings = tables.ratings(spark, sf_dir)
    assert _rows(S.strong_similarity(ratings, 0.9, 5)) == _rows(S.qualifying(S.item_similarity(ratings), 0.9, 5)) != []
    assert S.movies_in_reach(S.liked_ratings(ratings), 50).count() < ratings.select("movie_id").distinct().count() / 2


def test_a_single_table_of_pair_sums_is_read_as_it_is(spark, small_dir, tmp_path):
    state = SimilarityState(spark, str(tmp_path))
    state.apply(tables.ratings(spark, small_dir), 0)
    assert "Exchange" not in plan_text(state.similarity())


def test_sampling_rates_are_not_shuffled_with_the_pairs(spark, small_dir):
    plan = plan_text(S.approx_item_similarity(tables.ratings(spark, small_dir), min_pairs=5))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert shuffled and not [columns for columns in shuffled if re.search(r"\bq#|max#", columns)]


def test_both_neighbour_tables_share_the_movies_in_reach(spark, small_dir, monkeypatch):
    calls, find = [], S.movies_in_reach
    monkeypatch.setattr(S, "movies_in_reach", lambda *args: calls.append(args) or find(*args))
    sj.approx_similar_movies_quality(spark, small_dir).collect()
    assert len(calls) == 1


def test_the_current_rating_is_chosen_by_values_that_travel_once(spark):
    rows = [(1, 1, 2, None), (1, 1, 5, "x"), (1, 1, None, "7"), (1, 1, 3, "7"), (2, 1, None, None), (2, 1, 1, None), (2, 1, 1, "")]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, ts string")
    best = upsert.latest_per_key(df)
    assert _rows(best) == [(1, 1, 3, "7"), (2, 1, 1, "")]
    assert re.search(r"partial_max\(struct\((.*?)\)\)", plan_text(best))[1].count("ts#") == 1


def test_sampled_triples_are_shuffled_once(spark, small_dir):
    tree = plan_text(S.sampled_triples(tables.ratings(spark, small_dir), min_pairs=5)).split("\n\n")[0]
    assert tree.count(" Exchange (") == 1


def _tasks_by_movies(df):
    """How many tasks the pairs of ``df`` are dealt to before they are summed."""
    return int(re.search(r"hashpartitioning\(movie1#\d+L?, movie2#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_text(df))[1])


def test_tasks_that_sum_pairs_grow_with_the_pairs(spark, monkeypatch):
    rows = [(u, m, 4 + (u + m) % 2) for u in range(6) for m in range(4 * u)]
    rows += [rows[-1]] * 3 + [(None, 1, 5), (5, None, 5), (5, 2, None), (None, None, None)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    want = _rows(S.item_similarity(ratings))
    pairs = sum(x[3] for x in want)
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    sims = S.item_similarity(ratings)
    assert _rows(sims) == want and len(want) == 20 * 19 // 2
    # The three more copies of a row add its 19 pairs three times, but are not paired again.
    assert _tasks_by_movies(sims) >= (pairs - 3 * 19) // 10 > spark.sparkContext.defaultParallelism


def test_pairs_of_all_movies_are_computed_once_for_both_of_them(spark):
    sims = spark.createDataFrame([(1, 2, 0.99, 60), (1, 3, 0.98, 70), (2, 3, 0.98, 51)], "movie1 bigint, movie2 bigint, score double, num_pairs bigint")
    top = S.top_neighbours(sims, 1)
    assert _rows(top) == [(1, 1, 2, 0.99, 60), (2, 1, 1, 0.99, 60), (3, 1, 1, 0.98, 70)]
    assert "Union" not in plan_text(top)


def test_streamed_pairs_are_summed_in_tasks_that_grow_with_them(spark, monkeypatch):
    rows = [(u, m, 4 + (u + m) % 2, 1) for u in range(6) for m in range(4 * u)]
    old, new = (spark.createDataFrame([r for r in rows if r[1] % 2 == k], "user_id bigint, movie_id bigint, rating int, w bigint") for k in (0, 1))
    want = _rows(new_pair_sums(new, old))
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    sums = new_pair_sums(new, old)
    assert _rows(sums) == want != []
    assert _tasks_by_movies(sums) >= sum(r[-1] for r in want) // 10 > spark.sparkContext.defaultParallelism
