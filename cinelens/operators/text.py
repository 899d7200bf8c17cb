"""Word tokenizing and counting over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.expressions import ASCII_WORD, UNICODE_WORD, words
from cinelens.operators.ranking import ranked_top

__all__ = ["ASCII_WORD", "UNICODE_WORD", "tokenize", "word_count", "top_words", "distinctive_words"]


def tokenize(lines: DataFrame, pattern: str = ASCII_WORD, column: str = "value") -> DataFrame:
    """One row per word occurrence; a word is a maximal run of ``pattern``."""
    return lines.select(F.explode(words(column, pattern)).alias("word"))


def word_count(lines: DataFrame, pattern: str = ASCII_WORD, lower: bool = False,
               column: str = "value") -> DataFrame:
    """``word, n`` over all lines, case kept unless ``lower``.

    Counting is a partial aggregate, so each task ships one row per distinct
    word it saw rather than one row per occurrence.
    """
    tokens = tokenize(lines, pattern, column)
    if lower:
        tokens = tokens.select(F.lower("word").alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100, pattern: str = ASCII_WORD, lower: bool = True,
              column: str = "value") -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by ascending word."""
    counts = word_count(lines, pattern, lower, column)
    return ranked_top(counts, k, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def distinctive_words(lines: DataFrame, k: int = 10, pattern: str = ASCII_WORD) -> DataFrame:
    """``book_id, rank, word, n, score``: the ``k`` words that best set each book apart from the others.

    A word's score in a book is ``n * ln(books / books with the word)``, rounded to six decimals; ``n`` is its
    count there.  Case is ignored, ties go to the smaller word, and words of every book are left out, so a single
    book gives no rows.

    Words are counted per book map-side.  Those in every book, the most frequent ones, are dropped before the
    counts meet their document frequencies, and each task sends on only its ``k`` best words of a book.
    """
    books = lines.agg(F.count_distinct("book_id")).first()[0]
    counts = (lines.select("book_id", F.explode(words("value", pattern)).alias("word"))
              .groupBy("book_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_books")).where(F.col("_books") < books)
    score = F.round(F.col("n") * F.log(F.lit(float(books)) / F.col("_books")), 6)
    best = Window.partitionBy("book_id").orderBy(F.desc("score"), F.asc("word"))
    return (counts.join(spread, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("book_id", "rank", "word", "n", "score"))
