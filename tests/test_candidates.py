"""Best candidates per user: sums over scored pairs, without a row for every candidate."""

import pytest
from cinelens.plans.similarity_jobs import recommendations

from test_plans import plan_text


def test_recommendations_form_no_row_per_candidate(spark):
    ratings = spark.createDataFrame([(1, 10, 5)], "user_id bigint, movie_id bigint, rating int")
    sims = spark.createDataFrame([(10, 20, 0.99, 60)], "movie1 bigint, movie2 bigint, score double, num_pairs bigint")
    listed = recommendations(ratings, sims=sims)
    assert [tuple(r) for r in listed.collect()] == [(1, 1, 20, 0.99)]
    assert "Join type: Inner" not in plan_text(listed)
