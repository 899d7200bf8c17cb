"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters of the ASCII tokenizer: letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"
# Word characters of the Unicode tokenizer: any letter, any decimal digit, underscore.
UNICODE_WORD = r"[\p{L}\p{Nd}_]+"

# Seed and cut of the reproducible train/test split: a triple is 'train' when the
# first 8 hex digits of md5('42:user:movie:rating') are below 0.75 * 2^32.
SPLIT_SEED = 42
SPLIT_TRAIN_CUT = 3221225472

SECONDS_PER_DAY = 86400


def words(value: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Array of the maximal runs of ``pattern`` in ``value``, in order; never empty strings."""
    return F.regexp_extract_all(F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit("")),
                                F.lit(f"({pattern})"), 1)


def split_bucket(user_id: Column, movie_id: Column, rating: Column, seed: int = SPLIT_SEED) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('seed:user:movie:rating').

    ``concat_ws`` skips NULL parts together with their separator, which is the
    text the split rule hashes.
    """
    text = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"),
                       rating.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_label(user_id: Column, movie_id: Column, rating: Column, seed: int = SPLIT_SEED,
                cut: int = SPLIT_TRAIN_CUT) -> Column:
    return F.when(split_bucket(user_id, movie_id, rating, seed) < F.lit(cut), F.lit("train")) \
        .otherwise(F.lit("test"))


def rating_time(ts: Column) -> Column:
    """Seconds since the epoch (UTC) of a rating's ``ts`` text, or NULL.

    ``ts`` is either all digits (Unix seconds) or ``YYYY-MM-DD HH:MM:SS`` in UTC.
    The second form is computed arithmetically from its parts so the result does
    not depend on the session time zone.
    """
    digits = ts.rlike(r"^[0-9]+$")
    stamp = ts.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    day = F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd")
    hh = F.substring(ts, 12, 2).cast("int")
    mi = F.substring(ts, 15, 2).cast("int")
    ss = F.substring(ts, 18, 2).cast("int")
    clock_ok = (hh < 24) & (mi < 60) & (ss < 60)
    stamp_seconds = (F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
                     + hh * 3600 + mi * 60 + ss)
    return (F.when(digits, ts.try_cast("bigint"))
            .when(stamp & day.isNotNull() & clock_ok, stamp_seconds))


def utc_day(seconds: Column) -> Column:
    """Calendar day (UTC) of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """sum(xy) / (sqrt(sum(xx)) * sqrt(sum(yy))); NULL for a zero denominator."""
    return F.try_divide(sum_xy.cast("double"), F.sqrt(sum_xx) * F.sqrt(sum_yy))
