"""Randomised checks against brute-force Python versions of the same definitions."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelens.operators import ratings as R
from cinelens.operators import similarity as S
from cinelens.operators import upsert as UP

SCHEMA = "user_id bigint, movie_id bigint, rating int, ts string"

users = st.one_of(st.none(), st.integers(1, 4))
movies = st.one_of(st.none(), st.integers(1, 6))
stars = st.one_of(st.none(), st.integers(0, 6))
stamps = st.one_of(st.none(), st.sampled_from(["100", "200", "2016-01-01 00:00:00", "bad", "300", ""]))
rows = st.lists(st.tuples(users, movies, stars, stamps), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_similarity(data):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    by_user = defaultdict(list)
    for u, m, r, _ in data:
        if u is not None and m is not None and r is not None and r > 3:
            by_user[u].append((m, r))
    for items in by_user.values():
        for (m1, r1), (m2, r2) in itertools.permutations(items, 2):
            if m1 < m2:
                s = sums[(m1, m2)]
                s[0] += r1 * r2
                s[1] += r1 * r1
                s[2] += r2 * r2
                s[3] += 1
    return {k: (v[0] / (math.sqrt(v[1]) * math.sqrt(v[2])), v[3]) for k, v in sums.items()}


@SETTINGS
@given(data=rows)
def test_similarity_matches_brute_force(spark, data):
    # One heavy user (chunk=3) exercises the salted path next to plain users.
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.movie1, r.movie2): (r.score, r.num_pairs) for r in S.item_similarity(df, chunk=3).collect()}
    want = brute_similarity(data)
    assert got.keys() == want.keys()
    for k, (score, n) in want.items():
        assert got[k][1] == n and math.isclose(got[k][0], score, rel_tol=1e-12)


def _time(ts):
    if ts is None:
        return None
    if ts.isdigit():
        return int(ts)
    if len(ts) == 19 and ts[4] == "-":
        import datetime
        return int(datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
                   .replace(tzinfo=datetime.timezone.utc).timestamp())
    return None


def brute_latest(data):
    best = {}
    for u, m, r, ts in data:
        if u is None or m is None:
            continue
        t = _time(ts)
        key = (t is not None, t or 0, r is not None, r or 0, ts is not None, ts or "")
        if (u, m) not in best or key > best[(u, m)][0]:
            best[(u, m)] = (key, (u, m, r, ts))
    return sorted((v[1] for v in best.values()), key=repr)


@SETTINGS
@given(data=rows, cut=st.integers(0, 40))
def test_upsert_matches_brute_force_in_any_batches(spark, data, cut):
    first, second = data[:cut], data[cut:]
    a = spark.createDataFrame(first, SCHEMA)
    b = spark.createDataFrame(second, SCHEMA)
    merged = UP.merge(UP.merge(None, b), a)
    again = UP.merge(merged, a)
    want = brute_latest(data)
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == want
    assert sorted((tuple(r) for r in again.collect()), key=repr) == want


def brute_split(u, m, r):
    text = ":".join(str(p) for p in (42, u, m, r) if p is not None)
    return "train" if int(hashlib.md5(text.encode()).hexdigest()[:8], 16) < 3221225472 else "test"


@SETTINGS
@given(data=rows)
def test_profile_counts_match_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    triples = {(u, m, r) for u, m, r, _ in data if u is not None}
    prof = Counter()
    for measure, key, n in (tuple(x) for x in R.rating_profile(df).collect()):
        prof[(measure, key)] = n
    assert prof[("total", None)] == len(data)
    if triples:
        assert prof[("distinct", None)] == len(triples)
    want_split = Counter(brute_split(*t) for t in triples)
    for label in ("train", "test"):
        assert prof[(label, None)] == want_split[label]
    assert Counter({k: v for (m, k), v in prof.items() if m == "per_user"}) == Counter(t[0] for t in triples)
