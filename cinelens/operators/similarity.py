"""Item-to-item cosine similarity over liked co-ratings.

A *liked co-rating* is a pair of rating rows of one user for movies ``a < b``,
both rated above 3.  Rows are not deduplicated, so a repeated row pairs again.
For a movie pair, with ``x`` and ``y`` the ratings of ``a`` and ``b``::

    score     = sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))
    num_pairs = number of liked co-ratings

Both norms run over the co-raters only, which is not the cosine of the two
full rating columns.  Sums are over integers, widened to 64 bits, so they are
exact and independent of the order of reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.expressions import cosine
from cinelens.operators.skew import DEFAULT_CHUNK, salted_join, self_join, tasks_for
from cinelens.sources.storage import checkpoint_root

LIKED_ABOVE = 3
MIN_SCORE = 0.97
MIN_PAIRS = 50
TOP_K = 10


def liked_ratings(ratings: DataFrame, above: int = LIKED_ABOVE) -> DataFrame:
    """Rows with a rating strictly above ``above``; NULL is never above."""
    return ratings.where(F.col("rating") > F.lit(above))


def _pairable(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id", "rating"))


def co_rating_pairs(ratings: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every pair of one user's rows for movies ``movie1 < movie2``, any ratings.

    Identical rows are paired once, as weighted triples, and each pair is then
    repeated for every combination of the rows behind it.
    """
    copies = [F.explode(F.sequence(F.lit(1), F.col(w).cast("int"))).alias("_copy") for w in ("w1", "w2")]
    once, _ = _weighted_pairs(ratings, chunk)
    return once.select("*", copies[0]).drop("_copy").select("*", copies[1]).drop("_copy", "w1", "w2")


def pair_products(pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``xx, yy, xy`` of the two ratings, widened to 64 bits first."""
    x = F.col("rating1").cast("bigint")
    y = F.col("rating2").cast("bigint")
    return pairs.withColumns({"xx": x * x, "yy": y * y, "xy": x * y})


def _scored(sums: DataFrame) -> DataFrame:
    return sums.select("movie1", "movie2",
                       cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
                       F.col("num_pairs").cast("bigint").alias("num_pairs"))


def weighted_triples(rows: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, w``: pairable rows collapsed to triples with their multiplicity.

    Identical rows form identical pairs, so pairing triples and weighting each
    pair by ``w1 * w2`` gives the same sums as pairing the raw rows.  The
    collapse is a partial aggregate shuffled by the triple, which spreads a
    heavy user's rows over many tasks and removes repeats before the quadratic
    pairing.
    """
    return (_pairable(rows).groupBy("user_id", "movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("w")))


def _weighted_pairs(rows: DataFrame, chunk: int) -> tuple[DataFrame, int]:
    """``movie1, movie2, rating1, rating2, w1, w2``: every pair of one user's triples for two movies.

    Also how many there are at most.  The rows are joined with themselves on the
    user, and a user with many triples is spread over several tasks (see
    :func:`cinelens.operators.skew.self_join`).
    """
    joined, count = self_join(_pairable(rows), "user_id", F.col("p.movie_id") < F.col("b.movie_id"), weighted_triples, chunk)
    return joined.select(*[F.col(f"{side}_{c}").alias(f"{name}{n}")
                           for c, name in (("movie_id", "movie"), ("rating", "rating"), ("w", "w"))
                           for n, side in ((1, "p"), (2, "b"))]), count


def item_similarity(ratings: DataFrame, above: int = LIKED_ABOVE, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Score and support of every movie pair with a liked co-rating.

    The liked filter runs before the self-join, so it reaches the scan and only
    liked rows are paired; repeated rows are paired once as weighted triples
    (:func:`weighted_triples`).  Few users of a task share a pair of movies, so
    pairs are summed only after they are dealt by their movies, in tasks that
    hold a bounded number of them.  The sums are exact 64-bit integers.
    """
    pairs, count = _weighted_pairs(liked_ratings(ratings, above), chunk)
    w = F.col("w")
    pairs = pairs.select("movie1", "movie2", "rating1", "rating2", (F.col("w1") * F.col("w2")).alias("w"))
    sums = pair_products(pairs.repartition(tasks_for(pairs, count), "movie1", "movie2")).groupBy("movie1", "movie2").agg(
        *[F.sum(w * F.col(c)).alias(f"s{c}") for c in ("xy", "xx", "yy")], F.sum(w).alias("num_pairs"))
    return _scored(sums)


def neighbour_sums(ratings: DataFrame, movie_id: int, above: int = LIKED_ABOVE) -> DataFrame:
    """``movie_id, score, num_pairs`` of every movie with liked co-ratings with ``movie_id``.

    The target's liked rows are first reduced to one row per user: their count
    and the sums of their ratings and squares.  Every other liked row meets at
    most that one row, so the work is linear in the ratings, repeated rows and
    heavy users included, and pairs without the target are never formed.  The
    result equals filtering :func:`item_similarity` to pairs that contain the
    target, as the cosine is symmetric in its two sides.
    """
    liked = _pairable(liked_ratings(ratings, above)).withColumn("rating", F.col("rating").cast("bigint"))
    x = F.col("rating")
    target = (liked.where(F.col("movie_id") == F.lit(movie_id)).groupBy("user_id")
              .agg(F.count("*").alias("n"), F.sum(x).alias("sy"), F.sum(x * x).alias("syy")))
    met = liked.where(F.col("movie_id") != F.lit(movie_id)).join(target, "user_id")
    sums = met.groupBy("movie_id").agg(F.sum(x * F.col("sy")).alias("sxy"), F.sum(x * x * F.col("n")).alias("sxx"),
                                       F.sum("syy").alias("syy"), F.sum("n").alias("num_pairs"))
    return sums.select("movie_id", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "num_pairs")


def strong_pairs(sims: DataFrame, movie_id: int = 1, min_score: float = MIN_SCORE,
                 min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Pairs containing ``movie_id`` with score and support strictly above the thresholds."""
    return sims.where(((F.col("movie1") == movie_id) | (F.col("movie2") == movie_id))
                      & (F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs)))


def neighbours_of(sims: DataFrame, movie_id: int) -> DataFrame:
    """The member of each pair that is not ``movie_id``, with its score and support."""
    return (sims.where((F.col("movie1") == movie_id) | (F.col("movie2") == movie_id))
            .select(F.when(F.col("movie1") == movie_id, F.col("movie2")).otherwise(F.col("movie1"))
                    .alias("movie_id"), "score", "num_pairs"))


def qualifying(sims: DataFrame, min_score: float = MIN_SCORE, min_pairs: int = MIN_PAIRS) -> DataFrame:
    return sims.where((F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs)))


def movies_in_reach(liked: DataFrame, min_pairs: int) -> DataFrame:
    """``movie_id, _n``: movies that may have more than ``min_pairs`` co-ratings with another one, and their liked rows.

    A user's ``n`` rows for a movie meet at most as many rows of another movie as the user has for any single one,
    which bounds the support.  The table has at most one row per movie and is materialised once.
    """
    checkpoint_root(liked.sparkSession)
    rows = _pairable(liked).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    met = F.col("_n") * F.max("_n").over(Window.partitionBy("user_id"))
    return (rows.select("movie_id", "_n", met.alias("_met")).groupBy("movie_id").agg(F.sum("_n").alias("_n"), F.sum("_met").alias("_bound"))
            .where(F.col("_bound") > min_pairs).select("movie_id", "_n").checkpoint(eager=True))


def strong_similarity(ratings: DataFrame, min_score: float = MIN_SCORE, min_pairs: int = MIN_PAIRS,
                      reach: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`item_similarity` above both thresholds.

    Movies whose support cannot exceed ``min_pairs`` with any other are left out before pairs are formed
    (``reach``: :func:`movies_in_reach` of the liked ratings, if at hand).
    """
    reach = movies_in_reach(liked_ratings(ratings), min_pairs) if reach is None else reach
    return qualifying(item_similarity(ratings.join(F.broadcast(reach.select("movie_id")), "movie_id", "left_semi")), min_score, min_pairs)


def top_neighbours(sims: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each movie's ``k`` best partners: ``movie_id, rank, neighbour_id, score, num_pairs``.

    A pair serves both of its movies; each row is turned into two, so the pairs
    are computed once.  ``row_number() <= k`` lets Spark insert a per-partition
    group limit before the shuffle, so at most ``k`` rows per movie and map task
    cross the network.
    """
    ends = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("neighbour_id")) for a, b in (("movie1", "movie2"), ("movie2", "movie1"))]
    both = sims.select(F.inline(F.array(*ends)), "score", "num_pairs")
    w = Window.partitionBy("movie_id").orderBy(F.desc("score"), F.asc("neighbour_id"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "neighbour_id", "score", "num_pairs"))


def top_k_neighbours(neighbours: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest scores, ties by ascending movie id (a top-k, not a full sort)."""
    return neighbours.orderBy(F.desc("score"), F.asc("movie_id")).limit(k)


# Expected liked rows kept per movie when its rows are thinned (see approx_item_similarity).
APPROX_GAMMA = 4000.0


def _unit_hash(*cols: str, seed: int) -> F.Column:
    """A reproducible value in [0, 1) from a row's columns (stable under task retries)."""
    modulus = 2147483647
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(modulus)) / F.lit(float(modulus))


def sampling_rates(reach: DataFrame, gamma: float) -> DataFrame:
    """``movie_id, q``: the rate at which the liked rows of each movie in reach are sampled."""
    return F.broadcast(reach.select("movie_id", F.least(F.lit(1.0), F.sqrt(F.lit(gamma) / F.col("_n"))).alias("q")))


def _sampled(liked: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    kept = liked.join(rates, "movie_id").where(_unit_hash("user_id", "movie_id", "rating", seed=seed) < F.col("q"))
    return weighted_triples(kept)


def sampled_triples(ratings: DataFrame, gamma: float = APPROX_GAMMA, above: int = LIKED_ABOVE,
                    seed: int = 17, min_pairs: int = 0) -> DataFrame:
    """Liked triples ``user_id, movie_id, rating, w`` to pair, with the rate ``q`` their movie is sampled at.

    Movies that cannot have more than ``min_pairs`` co-ratings with any other are
    left out (:func:`movies_in_reach`), and rows are sampled before they are
    grouped: the choice depends on the triple alone.
    """
    liked = liked_ratings(ratings, above)
    rates = sampling_rates(movies_in_reach(liked, min_pairs), gamma)
    return _sampled(liked, rates, seed).join(rates, "movie_id")


def approx_item_similarity(ratings: DataFrame, gamma: float = APPROX_GAMMA, above: int = LIKED_ABOVE,
                           seed: int = 17, chunk: int = DEFAULT_CHUNK, min_pairs: int = 0,
                           reach: DataFrame | None = None) -> DataFrame:
    """Estimated score and support of movie pairs, forming only a sample of the co-ratings.

    Each liked (user, movie, rating) triple of movie ``m`` is kept with
    probability ``q_m = min(1, sqrt(gamma / n_m))`` (``n_m``: the movie's liked
    rows), decided by a hash of the triple so that reruns agree.  Pairs are
    formed among kept triples only and weighted by their multiplicities over
    ``q_a * q_b``, which makes the weighted pair sums
    unbiased (Horvitz-Thompson) estimates of the exact sums; the score is their
    ratio.  Movies with at most ``gamma`` liked rows are never thinned, so their
    pairs with each other are exact; the pairs of two popular movies, whose
    exact support is large, are estimated from about ``gamma`` co-ratings.  The
    number of pairs a user contributes no longer grows with the popularity of
    the movies they rated.  Pairs of movies that cannot have more than
    ``min_pairs`` co-ratings are not formed (see :func:`sampled_triples`;
    ``reach``: those that can, if at hand).
    """
    liked = liked_ratings(ratings, above)
    rates = sampling_rates(movies_in_reach(liked, min_pairs) if reach is None else reach, gamma)
    kept = _sampled(liked, rates, seed)
    joined = salted_join(kept, kept, "user_id", F.col("p.movie_id") < F.col("b.movie_id"), chunk,
                         upper=_pairable(liked))
    # All co-ratings of a pair have the same rate, so whole numbers are shuffled and weighted afterwards; scores need no weight.
    w = F.col("p_w") * F.col("b_w")
    x = F.col("p_rating").cast("bigint")
    y = F.col("b_rating").cast("bigint")
    sums = (joined.groupBy(F.col("p_movie_id").alias("movie1"), F.col("b_movie_id").alias("movie2"))
            .agg(F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"), F.sum(w * y * y).alias("syy"),
                 F.sum(w).alias("n")))
    for n in (1, 2):
        sums = sums.join(F.broadcast(rates.select(F.col("movie_id").alias(f"movie{n}"), F.col("q").alias(f"q{n}"))), f"movie{n}")
    return sums.select("movie1", "movie2", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
                       F.round(F.col("n") / (F.col("q1") * F.col("q2"))).cast("bigint").alias("num_pairs"))
