"""Sampled pair similarity: exact when nothing is thinned, close to exact when it is."""

import os

from cinelens.operators import similarity as S
from cinelens.plans import similarity_jobs
from cinelens.sources import tables


def _top(df):
    return {(r.movie_id, r.neighbour_id) for r in df.collect()}


def test_no_thinning_gives_the_exact_table(spark, sf_dir):
    r = tables.ratings(spark, sf_dir)
    exact = {(x.movie1, x.movie2): (x.score, x.num_pairs) for x in S.item_similarity(r).collect()}
    approx = {(x.movie1, x.movie2): (x.score, x.num_pairs)
              for x in S.approx_item_similarity(r, gamma=1e12).collect()}
    assert exact.keys() == approx.keys()
    for key, (score, pairs) in exact.items():
        assert abs(approx[key][0] - score) < 1e-9 and approx[key][1] == pairs


def test_thinned_top_lists_recall_most_exact_neighbours(spark, sf_dir):
    r = tables.ratings(spark, sf_dir)
    exact = _top(S.top_neighbours(S.qualifying(S.item_similarity(r))))
    approx = _top(S.top_neighbours(S.qualifying(S.approx_item_similarity(r, gamma=400.0))))
    assert exact
    assert len(exact & approx) / len(exact) >= 0.6


def _pairs_formed(triples):
    a, b = triples.select("user_id", "movie_id"), triples.select("user_id", "movie_id").toDF("user_id", "other")
    return a.join(b, "user_id").where("movie_id < other").count()


def test_default_job_forms_fewer_pairs_and_finds_the_exact_neighbours(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = tables.ratings(spark, data_dir)
    exact = _top(S.top_neighbours(S.qualifying(S.item_similarity(r))))
    approx = _top(similarity_jobs.approx_similar_movies(spark, data_dir))
    assert len(exact & approx) >= 0.9 * len(exact) > 0
    formed = _pairs_formed(S.sampled_triples(r, min_pairs=S.MIN_PAIRS))
    assert formed <= 0.6 * _pairs_formed(S.weighted_triples(S.liked_ratings(r))), formed


def test_left_out_movies_change_no_qualifying_pair(spark, sf_dir):
    r = tables.ratings(spark, sf_dir)
    rows = lambda sims: {(x.movie1, x.movie2, x.num_pairs) for x in S.qualifying(sims, 0.9, 5).collect()}
    assert rows(S.approx_item_similarity(r, gamma=1e12, min_pairs=5)) == rows(S.item_similarity(r))
