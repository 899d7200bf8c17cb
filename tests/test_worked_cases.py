"""Operators on small hand-built inputs with NULLs, ties, repeats and missing keys."""

import math

import pytest
from pyspark.sql import functions as F
from cinelens.operators import ratings as R
from cinelens.operators import similarity as S
from cinelens.operators import summaries as U
from cinelens.operators import text as T
from cinelens.operators import upsert as UP
from cinelens.operators import validation as V
from cinelens.plans.similarity_jobs import similar_to

RATING_ROWS = [
    (1, 1, 5, "10"), (1, 2, 4, "11"), (1, 3, 5, "12"),
    (2, 1, 4, "13"), (2, 2, 5, "14"), (2, 3, 3, "15"),
    (3, 1, 5, "16"), (3, 3, 5, "17"), (3, 3, 5, "17"),   # an exact repeat
    (4, 2, 2, "18"), (4, 2, 4, "19"),                     # a changed rating
    (None, 1, 5, "20"),                                   # no user
]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATING_ROWS, "user_id bigint, movie_id bigint, rating int, ts string")


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(1, "Alpha", "Drama"), (2, "Beta", "Comedy")],
                                 "movie_id bigint, title string, genres string")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_totals_and_histograms(ratings):
    row = R.rating_totals(ratings).first()
    assert (row.n_total, row.n_distinct) == (12, 10)
    assert as_dict(R.rating_histogram(ratings), "rating", "n") == {2: 1, 3: 1, 4: 3, 5: 5}
    assert as_dict(R.raw_rating_histogram(ratings), "rating", "n") == {2: 1, 3: 1, 4: 3, 5: 7}
    assert [tuple(r) for r in R.ratings_per_user(ratings).collect()] == [(1, 3), (2, 3), (3, 2), (4, 2)]
    assert [tuple(r) for r in R.ratings_per_movie(ratings).collect()] == [(2, 4), (1, 3), (3, 3)]


def test_profile_families_sum_to_distinct(ratings):
    prof = R.rating_profile(ratings).collect()
    distinct = [r.n for r in prof if r.measure == "distinct"][0]
    assert distinct == 10
    for fam in ["per_rating", "per_user", "per_movie"]:
        assert sum(r.n for r in prof if r.measure == fam) == distinct
    assert sum(r.n for r in prof if r.measure in ("train", "test")) == distinct


def test_pairs_and_similarity(ratings):
    assert S.co_rating_pairs(ratings).count() == 8
    sims = {(r.movie1, r.movie2): (r.score, r.num_pairs) for r in S.item_similarity(ratings).collect()}
    assert set(sims) == {(1, 2), (1, 3), (2, 3)}
    assert math.isclose(sims[(1, 2)][0], 40 / 41, rel_tol=1e-12) and sims[(1, 2)][1] == 2
    assert math.isclose(sims[(1, 3)][0], 1.0, rel_tol=1e-12) and sims[(1, 3)][1] == 3
    assert math.isclose(sims[(2, 3)][0], 1.0, rel_tol=1e-12) and sims[(2, 3)][1] == 1


def test_similar_to_thresholds_and_titles(ratings, movies):
    rows = [tuple(r) for r in similar_to(ratings, movies, 1, min_pairs=1).collect()]
    assert rows[0][0] == 3 and rows[0][1] is None and rows[0][3] == 3
    assert rows[1][:2] == (2, "Beta") and math.isclose(rows[1][2], 40 / 41)
    assert [r.movie_id for r in similar_to(ratings, movies, 1, min_pairs=2).collect()] == [3]
    assert [r.movie_id for r in similar_to(ratings, movies, 1, min_pairs=1, min_score=0.98).collect()] == [3]
    rows = similar_to(ratings, movies, 3, min_pairs=1).collect()
    assert (rows[0].movie_id, rows[0].title, rows[0].num_pairs) == (1, "Alpha", 3)


def test_anchored_neighbours_equal_filtered_pairs(spark, small_dir):
    r = spark.read.parquet(f"{small_dir}/movie_ratings.parquet")
    anchored = {(x.movie_id, x.num_pairs, round(x.score, 12)) for x in S.neighbour_sums(r, 1).collect()}
    full = {(x.movie_id, x.num_pairs, round(x.score, 12))
            for x in S.neighbours_of(S.item_similarity(r), 1).collect()}
    assert anchored == full and anchored


def test_salting_keeps_every_pair(spark, ratings):
    plain = sorted(tuple(r) for r in S.co_rating_pairs(ratings).collect())
    for chunk in (1, 2):  # every user heavy; a mix of heavy and light users
        salted = sorted(tuple(r) for r in S.co_rating_pairs(ratings, chunk=chunk).collect())
        assert plain == salted
    anchored = {(x.movie_id, x.num_pairs) for x in S.neighbour_sums(ratings, 1).collect()}
    salted = S.neighbours_of(S.item_similarity(ratings, chunk=1), 1)
    assert anchored == {(x.movie_id, x.num_pairs) for x in salted.collect()}


def test_identical_rows_pair_in_full(spark):
    rows = spark.createDataFrame([(1, 10, 5)] * 3000 + [(1, 20, 4)] * 2 + [(1, 30, None)], "user_id long, movie_id long, rating int")
    pairs = S.co_rating_pairs(rows, chunk=1).groupBy("movie1", "movie2", "rating1", "rating2").count().collect()
    assert {tuple(r) for r in pairs} == {(10, 20, 5, 4, 6000), (10, 30, 5, None, 3000), (20, 30, 4, None, 2)}
    near = S.neighbour_sums(rows, 10).collect()
    assert [(r.movie_id, r.num_pairs) for r in near] == [(20, 6000)] and math.isclose(near[0].score, 1.0)


def test_words(spark):
    # Made-up text for the tokenizer.
    lines = spark.createDataFrame([("The cat, the CAT; don't café x_1",), ("",), ("...cat!",)], "value string")
    counts = as_dict(T.word_count(lines), "word", "n")
    assert counts == {"cat": 2, "The": 1, "the": 1, "CAT": 1, "don": 1, "t": 1, "caf": 1, "x_1": 1}
    uni = as_dict(T.word_count(lines, T.UNICODE_WORD), "word", "n")
    assert uni["café"] == 1 and "caf" not in uni


def test_people_weather_purchases(spark):
    people = spark.createDataFrame([(0, "Ann", 18, 10), (1, "Bo", 18, 15), (2, "Cy", 19, 7), (3, "Di", 19, None),
                                    (4, "Ed", None, 3)], "id bigint, name string, age int, friends int")
    assert sorted(r.id for r in U.people_up_to_age(people).collect()) == [0, 1]
    assert as_dict(U.avg_friends_by_age(people), "age", "avg_friends") == {18: 12.5, 19: 7.0, None: 3.0}
    weather = spark.createDataFrame([("A", "TMIN", -148), ("A", "TMIN", -125), ("A", "TMAX", -200), ("B", "PRCP", 0),
                                     ("C", "tmin", -300), ("C", "TMIN ", -300)],
                                    "station_id string, measure string, temperature int")
    assert as_dict(U.min_temperature(weather), "station_id", "min_temperature") == {"A": -148}
    orders = spark.createDataFrame([(44, 1, 0.10), (44, 2, 0.20), (35, 3, 5.00), (36, 4, None)],
                                   "customer_id bigint, item_id bigint, amount double")
    spend = {r.customer_id: r.total_spend for r in U.total_spend(orders).collect()}
    assert str(spend[44]) == "0.30" and str(spend[35]) == "5.00" and spend[36] is None
    ranked = [(r.rank, r.customer_id) for r in U.spend_ranking(orders).collect()]
    assert sorted(ranked) == [(1, 35), (2, 44)]


def test_validation_reasons(spark):
    rows = spark.createDataFrame([(None, None, None, "TimeStamp"), (1, None, 4, "1"), (1, 2, None, "1"),
                                  (1, 2, 6, "1"), (1, 2, 0, "1"), (1, 2, 3, None)],
                                 "user_id bigint, movie_id bigint, rating int, ts string")
    got = [r.reason for r in V.validate(rows).collect()]
    assert got == ["missing_user", "missing_movie", "missing_rating", "rating_out_of_range",
                   "rating_out_of_range", None]


def test_upsert_laws(spark):
    rows = spark.createDataFrame([
        (1, 1, 3, "100"), (1, 1, 4, "2024-01-01 00:00:00"), (1, 1, 2, "bad"),
        (1, 2, None, "200"), (1, 2, 1, "200"), (2, 1, 5, None), (2, 1, 4, "junk"), (None, 1, 5, "300"),
        (1, 1, 4, "2024-01-01 00:00:00")], "user_id bigint, movie_id bigint, rating int, ts string")
    once = sorted(tuple(r) for r in UP.merge(None, rows).collect())
    assert once == [(1, 1, 4, "2024-01-01 00:00:00"), (1, 2, 1, "200"), (2, 1, 5, None)]
    a, b = rows.where("rating >= 4 or rating is null"), rows.where("rating < 4")
    split = sorted(tuple(r) for r in UP.merge(UP.merge(None, b), a).collect())
    again = sorted(tuple(r) for r in UP.merge(UP.merge(UP.merge(None, a), b), a).collect())
    assert split == once == again


def test_split_is_disjoint_exhaustive_and_partition_independent(spark, sf_dir):
    r = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet")
    a = R.train_test_split(R.distinct_ratings(r))
    b = R.train_test_split(R.distinct_ratings(r.repartition(13)))
    cols = ["user_id", "movie_id", "rating", "split"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.count() == R.distinct_ratings(r).count()
    assert set(x.split for x in a.select("split").distinct().collect()) == {"train", "test"}


def test_histograms_sum_to_totals(spark, sf_dir):
    r = spark.read.parquet(f"{sf_dir}/movie_ratings.parquet")
    totals = R.rating_totals(r).first()
    assert sum(x.n for x in R.rating_histogram(r).collect()) == totals.n_distinct
    assert sum(x.n for x in R.raw_rating_histogram(r).collect()) == totals.n_total
    assert sum(x.n for x in R.split_sizes(R.train_test_split(R.distinct_ratings(r))).collect()) == totals.n_distinct


def test_rating_time_ignores_the_session_time_zone(spark):
    from cinelens.functions.expressions import rating_time, utc_day
    rows = spark.createDataFrame([("1489512345",), ("2017-03-14 17:25:45",), ("2017-02-30 00:00:00",),
                                  ("bad",), (None,), ("2024-12-31 23:59:59",)], "ts string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = rows.select(rating_time(F.col("ts")).alias("t"))
            results.append([(r.t, r.d) for r in out.select("t", utc_day(F.col("t")).alias("d")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert [t for t, _ in results[0]] == [1489512345, 1489512345, None, None, None, 1735689599]
    assert str(results[0][5][1]) == "2024-12-31"
