"""Each job compared with its SQL statement on DuckDB, at sf0.01 and on the odd tables."""

import pytest
from cinelens.plans import similarity_jobs as sj

from oracle import same_rows

# Quadratic in rows per user, so it runs on the smaller folders only.
SMALL_ONLY = {"co_rating_pairs": (sj.co_rating_pairs, sj.CO_RATING_PAIRS_SQL, False)}


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_pairs_match_sql(spark, small_dir, name):
    job, sql, ordered = SMALL_ONLY[name]
    same_rows(job(spark, small_dir), sql, small_dir, ordered=ordered)
