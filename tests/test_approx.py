"""Sketch-based jobs checked against exact counts within their stated error bounds."""

import pytest

from cinelens.plans import approx_jobs as aj

from oracle import duck


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def data_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_raters_within_bound(spark, data_dir):
    got = {r.movie_id: r.raters for r in aj.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= max(0.05 * e, 2 if e < 40 else 0), (m, got[m], e)


def test_rating_totals_within_bound(spark, data_dir):
    row = aj.approx_rating_totals(spark, data_dir).collect()[0]
    total, distinct = duck(data_dir).execute(
        "SELECT (SELECT count(*) FROM movie_ratings), (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, "
        "rating FROM movie_ratings WHERE user_id IS NOT NULL))").fetchone()
    assert row.n_total == total
    assert abs(row.n_distinct - distinct) <= 0.02 * distinct


def _check_top(got, exact, total, est_bound, set_bound):
    counts = sorted(exact.values(), reverse=True)
    kth = counts[min(99, len(counts) - 1)]
    assert len(got) == min(100, len(exact))
    for key, est in got.items():
        assert abs(est - exact[key]) <= est_bound * total, (key, est, exact[key])
        assert exact[key] >= kth - set_bound * total
    for key, c in exact.items():
        if c > kth + set_bound * total:
            assert key in got, key


def test_movie_popularity_top(spark, data_dir):
    got = {r.movie_id: r.n_est for r in aj.approx_movie_popularity_top(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT movie_id, count(*) FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY 1").fetchall())
    _check_top(got, exact, sum(exact.values()), 0.001, 0.002)


def test_top_words(spark, data_dir):
    got = {r.word: r.n_est for r in aj.approx_top_words(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT w, count(*) FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines) "
        "GROUP BY 1").fetchall())
    _check_top(got, exact, sum(exact.values()), 0.0005, 0.001)


def test_sketches_are_exact_on_a_small_table(spark):
    from cinelens.operators import approx as A
    rows = spark.createDataFrame([
        (1, 10, 5, "a"), (1, 10, 5, "a"), (2, 10, 4, "b"), (None, 10, 5, "c"), (3, 11, 1, "d"),
        (3, None, 1, "e"), (3, None, None, "f"), (None, None, None, "TimeStamp")],
        "user_id bigint, movie_id bigint, rating int, ts string")
    raters = {r.movie_id: r.raters for r in A.distinct_raters_per_movie(rows).collect()}
    assert raters == {10: 2.0, 11: 1.0}
    totals = A.rating_totals(rows).first()
    assert totals.n_total == 8 and totals.n_distinct == 5.0
    top = {r.movie_id: r.n_est for r in A.movie_popularity_top(rows, 100).collect()}
    assert top == {10: 4.0, 11: 1.0}
