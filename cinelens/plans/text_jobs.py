"""Word jobs over the book text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import text as T
from cinelens.sources import tables

TOKENIZE_LINES_SQL = """
SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM book_lines
"""
BOOK_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY word"
BOOK_WORD_COUNT_UNICODE_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(value, '[\\p{L}\\p{Nd}_]+')) AS word FROM book_lines)
GROUP BY word
"""
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n FROM (
  SELECT lower(word) AS word, count(*) AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY 1)
ORDER BY n DESC, word LIMIT 100
"""
DISTINCTIVE_BOOK_WORDS_SQL = """
WITH counts AS (
  SELECT book_id, lower(word) AS word, count(*) AS n
  FROM (SELECT book_id, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM book_lines) GROUP BY ALL),
spread AS (SELECT word, count(*) AS books FROM counts GROUP BY word),
scored AS (
  SELECT book_id, word, n, round(n * ln((SELECT count(DISTINCT book_id) FROM book_lines) / books), 6) AS score
  FROM counts JOIN spread USING (word) WHERE books < (SELECT count(DISTINCT book_id) FROM book_lines))
SELECT book_id, CAST(row_number() OVER w AS INT) AS rank, word, n, score FROM scored
WINDOW w AS (PARTITION BY book_id ORDER BY score DESC, word)
QUALIFY row_number() OVER w <= 10
"""


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, "book_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ASCII word occurrence in the book text."""
    return T.tokenize(_book(spark, data_dir))


def book_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every ASCII word, case kept."""
    return T.word_count(_book(spark, data_dir))


def book_word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word of Unicode letters, digits and underscore."""
    return T.word_count(_book(spark, data_dir), T.UNICODE_WORD)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks 1..100 of lower-cased ASCII words by frequency."""
    from pyspark.sql import functions as F
    return T.top_words(_book(spark, data_dir), 100).select(F.col("rank").cast("int").alias("rank"), "word", "n")


def distinctive_book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each book apart from the others."""
    return T.distinctive_words(_book(spark, data_dir))
