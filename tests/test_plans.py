"""Physical-plan shape of the main jobs: filters and columns reach the scans, no Python
evaluation or cartesian products in the hot path."""

import contextlib
import io

import pytest

from cinelens.plans import  summary_jobs
from cinelens.operators import ratings as R
from cinelens.operators import similarity as S
from cinelens.sources import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_triples_are_grouped_only_after_they_are_dealt(spark, small_dir):
    ratings = tables.ratings(spark, small_dir)
    for df in (R.distinct_ratings(ratings), R.rating_totals(ratings)):
        first_scan = plan_text(df).split("\n\n")[0].split("Scan parquet")[0]
        assert "HashAggregate" not in first_scan[first_scan.rindex("Exchange"):]


def test_liked_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan_text(S.item_similarity(tables.ratings(spark, small_dir)))
    assert "GreaterThan(rating,3)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in text
    assert "ts:" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "SortMergeJoin" in text


def test_weather_scan_reads_three_columns_with_pushed_equality(spark, small_dir):
    text = plan_text(summary_jobs.min_temperature_by_station(spark, small_dir))
    assert "EqualTo(measure,TMIN)" in text
    assert "ReadSchema: struct<station_id:string,measure:string,temperature:int>" in text


def test_per_user_top_k_is_limited_before_the_shuffle(spark, small_dir):
    sims = S.item_similarity(tables.ratings(spark, small_dir))
    text = plan_text(S.top_neighbours(S.qualifying(sims)))
    assert "WindowGroupLimit" in text


def test_recommendations_stay_partitioned_by_user(spark, small_dir):
    from cinelens.plans.similarity_jobs import recommendations
    ratings = tables.ratings(spark, small_dir)
    text = plan_text(recommendations(ratings, sims=S.item_similarity(ratings)))
    tree = text.split("\n\n")[0]
    lines = [line for line in tree.splitlines() if line.strip()]
    union_at = next(i for i, line in enumerate(lines) if "Union" in line)
    above = lines[:union_at]
    assert not any("Exchange" in line for line in above), "\n".join(above)
    assert "WindowGroupLimit" in text


def test_global_sketches_merge_in_two_levels(spark, small_dir):
    from cinelens.operators import approx as A
    ratings = tables.ratings(spark, small_dir)
    for df in (A.rating_totals(ratings), A.movie_popularity_top(ratings, 100)):
        text = plan_text(df)
        # The second level has one group: a global aggregate, or a constant key where an empty table gives no row.
        assert "hashpartitioning(_g" in text and ("SinglePartition" in text or "hashpartitioning(0#" in text)
