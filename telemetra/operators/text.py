"""Text operators over document tables: word counts, top-k, anagram groups, log ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.words import NON_WORD, words
from telemetra.operators.ranking import global_rank


def word_frequency(docs: DataFrame, banned: list[str] | None = None, pattern: str = NON_WORD) -> DataFrame:
    """Occurrences of every lower-cased word over all texts, banned words removed.

    Tokens are exploded and counted with a map-side combined aggregate, so a very
    frequent word costs one partial count per task; the banned list is a literal
    set, never a join.
    """
    w = docs.select(F.explode(words(F.col("text"), pattern)).alias("word"))
    if banned:
        w = w.where(~F.col("word").isin([b.lower() for b in banned]))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_k_words(freq: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ranked 1..k."""
    from pyspark.sql import Window

    top = freq.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # At most k rows reach this window, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def most_common_word(docs: DataFrame, banned: list[str] | None = ("a",), pattern: str = NON_WORD) -> DataFrame:
    """Per document row, the most frequent allowed word (ties: smallest word).

    Each row gets its own identity, so repeated ``doc_id`` values give one row
    each. Counting is keyed by ``(row, word)`` and the pick by row, both
    map-side combined.
    """
    rows = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    w = rows.select("_row", "doc_id", F.explode(words(F.col("text"), pattern)).alias("word"))
    if banned:
        w = w.where(~F.col("word").isin([b.lower() for b in banned]))
    counts = w.groupBy("_row", "doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("_row", "doc_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("word"))).alias("b"))
    return best.select("doc_id", F.col("b.word").alias("word"), (-F.col("b.neg")).alias("n"))


def anagram_groups(docs: DataFrame, pattern: str = NON_WORD) -> DataFrame:
    """Distinct words grouped by their sorted characters (code-point order)."""
    distinct_words = docs.select(F.explode(words(F.col("text"), pattern)).alias("word")).distinct()
    sig = F.array_join(F.array_sort(F.split(F.col("word"), "")), "")
    return distinct_words.groupBy(sig.alias("signature")).agg(
        F.array_sort(F.collect_list("word")).alias("members"), F.count(F.lit(1)).cast("int").alias("size")
    )


def _utf16_key(c: Column) -> Column:
    """A binary key whose byte order is UTF-16 code-unit order."""
    return F.encode(c, "UTF-16BE")


def order_log_lines(docs: DataFrame) -> DataFrame:
    """Letter logs first (by body, then id, in UTF-16 order; ties in input order),
    then digit logs in input order; ``rank`` numbers the result from 1."""
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n")).alias("line_no", "line")
    )
    pos = F.instr(F.col("line"), " ")
    ident = F.when(pos > 0, F.expr("substring(line, 1, instr(line, ' ') - 1)"))
    body = F.when(pos > 0, F.expr("substring(line, instr(line, ' ') + 1)"))
    parsed = lines.select(
        "doc_id", F.col("line_no").cast("int").alias("line_no"), "line", ident.alias("_id"), body.alias("_body")
    ).where(F.col("_body").isNotNull() & (F.col("_body") != "") & ~F.col("_body").startswith(" "))
    digit = F.col("_body").rlike(r"^\p{Nd}")
    keyed = parsed.withColumn("_digit", digit.cast("int"))
    order = [
        F.col("_digit"),
        F.when(F.col("_digit") == 0, _utf16_key(F.col("_body"))),
        F.when(F.col("_digit") == 0, _utf16_key(F.col("_id"))),
        F.col("doc_id"), F.col("line_no"),
    ]
    return global_rank(keyed, order, "rank").select("doc_id", "line_no", "rank", "line")
