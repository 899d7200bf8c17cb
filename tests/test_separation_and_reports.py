"""Degrees of separation, distinctive words, monthly climate and rater retention on small rows built here."""

import datetime
import math

from pyspark.sql import functions as F
from cinelens.operators import ratings as R
from cinelens.operators import summaries as U
from cinelens.operators import text as T


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def book(spark, *rows):
    return spark.createDataFrame([(b, i, v) for i, (b, v) in enumerate(rows)], "book_id long, line_no int, value string")


def test_distinctive_words_break_ties_and_ignore_case(spark):
    table = book(spark, (1, "Zeta alpha zeta, the"), (1, "ALPHA beta"), (2, "the beta gamma_1"), (3, "the"), (4, ""))
    rows = {(r.book_id, r.rank): (r.word, r.n, r.score) for r in T.distinctive_words(table, 3).collect()}
    once, twice, thrice = (round(math.log(4 / b), 6) for b in (1, 2, 3))
    assert rows == {(1, 1): ("alpha", 2, round(2 * math.log(4), 6)), (1, 2): ("zeta", 2, round(2 * math.log(4), 6)), (1, 3): ("beta", 1, twice),
                    (2, 1): ("gamma_1", 1, once), (2, 2): ("beta", 1, twice), (2, 3): ("the", 1, thrice), (3, 1): ("the", 1, thrice)}


def test_a_single_book_has_no_distinctive_words(spark):
    assert T.distinctive_words(book(spark, (1, "some words"), (1, "more words"))).count() == 0
    assert T.distinctive_words(book(spark, (1, "x")).limit(0)).count() == 0


def test_climate_leaves_out_failed_missing_and_repeated_readings(spark):
    rows = [("a", "20200101", "TMIN", 10, "", "", ""), ("a", "20200101", "TMIN", 10, "", "", ""), ("a", "20200101", "TMIN", 20, "", "", ""),
            ("a", "20210131", "TMIN", -40, "", "", ""), ("a", "20200102", "TMIN", 500, "", "X", ""), ("a", "20200103", "TMIN", -9999, "", "", ""),
            ("a", "20200230", "TMIN", 1, "", "", ""), ("a", "2020010", "TMIN", 1, "", "", ""), ("a", "20200104", "tmin", 1, "", "", ""),
            ("a", "20200104", "TMIN", None, "", "", ""), ("a", "20200105", "PRCP", 3, "", "", ""), ("a", "20200105", "PRCP", 4, "", "", ""),
            ("a", "20200106", "PRCP", 0, "", "", ""), ("b", "20200601", "SNOW", 3, "", "", ""), ("b", "20200701", "PRCP", 0, "", "", "")]
    table = spark.createDataFrame(rows, "station_id string, ts string, measure string, temperature int, col1 string, col2 string, col3 string")
    day = datetime.date
    found = {(r.station_id, r.month): (r.mean_high, r.mean_low, r.wet_days, r.usual_low) for r in U.monthly_climate(table).collect()}
    assert found == {("a", day(2020, 1, 1)): (None, 15.0, 1, -10 / 3), ("a", day(2021, 1, 1)): (None, -40.0, 0, -10 / 3), ("b", day(2020, 7, 1)): (None, None, 0, None)}


def test_retention_counts_users_once_a_month(spark):
    stamp = lambda *d: str(int(datetime.datetime(*d, tzinfo=datetime.timezone.utc).timestamp()))
    rows = [(1, stamp(2020, 1, 31, 23, 59)), (1, "2020-02-01 00:00:00"), (1, stamp(2020, 2, 9)), (1, stamp(2021, 1, 1)), (2, stamp(2020, 1, 5)), (3, stamp(2020, 2, 1)),
            (None, stamp(2020, 1, 1)), (4, "TimeStamp"), (4, None), (5, "2020-13-01 00:00:00")]
    table = spark.createDataFrame(rows, "user_id long, ts string")
    found = {(r.cohort.isoformat(), r.month_no): (r.active, r.cohort_size) for r in R.retention(table).collect()}
    assert found == {("2020-01-01", 0): (2, 2), ("2020-01-01", 1): (1, 2), ("2020-01-01", 12): (1, 2), ("2020-02-01", 0): (1, 1)}
    again = R.retention(table.union(table).orderBy(F.desc("ts")))
    assert {(r.cohort.isoformat(), r.month_no): (r.active, r.cohort_size) for r in again.collect()} == found


def test_frost_spells_cross_months_and_end_at_gaps(spark):
    rows = [("a", d, "TMIN", t, "", "", "") for d, t in (("20191231", -5), ("20200101", -1), ("20200101", 4), ("20200102", 0), ("20200103", -2), ("20200105", -9), ("20200106", -3))]
    rows += [("b", "20200104", "TMIN", -7, "", "", ""), ("b", "20200105", "TMIN", -7, "", "X", ""), rows[0]]
    table = spark.createDataFrame(rows, "station_id string, ts string, measure string, temperature int, col1 string, col2 string, col3 string")
    found = sorted((r.station_id, r.first_day.isoformat(), r.last_day.isoformat(), r.days, r.lowest) for r in U.frost_spells(table).collect())
    assert found == [("a", "2019-12-31", "2020-01-01", 2, -5), ("a", "2020-01-03", "2020-01-03", 1, -2), ("a", "2020-01-05", "2020-01-06", 2, -9),
                     ("b", "2020-01-04", "2020-01-04", 1, -7)]
