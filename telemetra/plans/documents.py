"""Text jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import text as X
from telemetra.sources.tables import read_table


def _docs(spark, d):
    return read_table(spark, d, "documents").select("doc_id", "text")


def word_frequency_job(spark: SparkSession, source_dir: str, banned: list[str] | None = None) -> DataFrame:
    return X.word_frequency(_docs(spark, source_dir), banned)


def top_k_words_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return X.top_k_words(X.word_frequency(_docs(spark, source_dir)), k)


def most_common_word_job(spark: SparkSession, source_dir: str, banned: list[str] | None = None) -> DataFrame:
    return X.most_common_word(_docs(spark, source_dir), banned if banned is not None else ["a"])


def anagram_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.anagram_groups(_docs(spark, source_dir))


def order_log_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.order_log_lines(_docs(spark, source_dir))


# Reference SQL (DuckDB, tables registered as views) for word counting.
WORD_COUNTS_SQL = """
    SELECT lower(w) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS w FROM documents WHERE text IS NOT NULL)
    WHERE w <> '' GROUP BY 1
"""

TEN_MOST_FREQUENT_WORDS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
    FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10
"""
