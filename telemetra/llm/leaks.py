"""Benchmark passages inside training documents, found by winnowing.

Every run of ``width`` words has a fingerprint: the smallest hash of the ``gram``-word runs inside it. Neighbouring runs mostly
share theirs, so a text has few. Two texts with a common run of ``width`` words always share its fingerprint.

1. The fingerprints of the benchmark fill a bit table of fixed size.
2. Documents are read once. Runs whose fingerprint is in the bit table are candidates; for nearly all documents there are none.
3. Candidates join the benchmark on the fingerprint and are extended to the whole run, which must be equal too.
4. Runs that overlap are joined to spans.

An item with fewer than ``width`` words is one run, whose fingerprint is the run itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import save
from telemetra.llm.words import ODD, Words, flat_text, mix, slices, split_words

#: Bytes of lower-cased text between words: all of ASCII but digits and letters.
GAPS = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])
TABLE_BITS = 24
RUN = "array<struct<start:long,words:int,print:long,whole:long>>"


def _joined(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` word hashes that begins at ``first``."""
    out = np.full(len(first), width, np.uint64) * ODD
    for j in range(width):
        out = mix(out * ODD + hashes[first + j])
    return out


def _runs(words: Words, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each run of ``width`` words that lies within one text."""
    count = np.diff(words.offsets)
    each = np.maximum(count - width + 1, 0)
    first = np.repeat(words.offsets[:-1] - np.cumsum(each) + each, each) + np.arange(each.sum())
    if not len(first):
        return first, np.zeros(0, np.uint64)
    grams = _joined(words.hashes, np.arange(len(words.hashes) - gram + 1), gram)
    least = grams[first]
    for j in range(1, width - gram + 1):
        np.minimum(least, grams[first + j], out=least)
    return first, least


def _marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """True for fingerprints whose bit is set in ``table``."""
    slot = prints >> np.uint64(64 - TABLE_BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _run_lists(where: np.ndarray, texts: np.ndarray, columns: list[np.ndarray], rows: int) -> pa.Array:
    """A list of runs for each of ``rows`` texts; run ``i`` belongs to text ``texts[i]``."""
    order = np.lexsort((where, texts))
    runs = pa.StructArray.from_arrays([pa.array(x[order]) for x in (where, *columns)], names=["start", "words", "print", "whole"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts[order], np.arange(rows + 1)), pa.int32()), runs)


def _text_runs(texts: DataFrame, width: int, gram: int, table: np.ndarray | None, short: list[int]) -> DataFrame:
    """``texts(id, text)`` with ``n_words`` and ``runs``.

    Without a ``table`` these are all runs of a benchmark item; a shorter item is one run. With one, only those of a
    document whose fingerprint is in the table, for runs of ``width`` words and of the lengths in ``short``.
    """

    def found(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        first, prints = _runs(words, width, gram)
        if table is None:
            yield width, first, prints, _joined(words.hashes, first, width)
            count = np.diff(words.offsets)
            for size in range(1, width):
                first = words.offsets[:-1][count == size]
                whole = _joined(words.hashes, first, size)
                yield size, first, whole, whole
            return
        hit = _marked(table, prints)
        yield width, first[hit], prints[hit], _joined(words.hashes, first[hit], width)
        for size in short:
            first, whole = _runs(words, size, size)
            hit = _marked(table, whole)
            yield size, first[hit], whole[hit], whole[hit]

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(*flat_text(part.column("text"), lower=True), GAPS)
                sizes, first, prints, whole = zip(*found(words), strict=True)
                size = np.repeat(np.array(sizes, np.int32), [len(x) for x in first])
                first, prints, whole = (np.concatenate(x) for x in (first, prints, whole))
                text = np.searchsorted(words.offsets, first, side="right") - 1
                runs = _run_lists(first - words.offsets[text], text, [size, prints.view(np.int64), whole.view(np.int64)], len(part))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(words.offsets)), runs], names=["id", "n_words", "runs"])

    schema = texts.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUN).alias("runs")).schema
    return texts.select("id", "text").mapInArrow(run, schema)


def _bit_table(prints: DataFrame) -> np.ndarray:
    """2 ** 24 bits, set where a ``print`` begins with their number; at most 2 ** 18 rows come to the driver."""
    slots = prints.select(F.shiftrightunsigned("print", 64 - TABLE_BITS).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for row in words.collect():
        table[row["at"]] = row["bits"]
    return table.view(np.uint64)


def _spans(hits: DataFrame) -> DataFrame:
    """``row``, ``n_hit`` and ``spans``: runs of a row that overlap or touch are one span."""
    order = Window.partitionBy("row").orderBy("start")
    before = F.max(F.col("start") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = hits.withColumn("new", F.coalesce((F.col("start") > before).cast("long"), F.lit(1)))
    numbered = begun.withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("row", "span").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("words")).alias("end"))
    return whole.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", item_col: str = "item_id",
               item_text: str = "text", width: int = 10, gram: int = 5) -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each row of ``docs``.

    spans: ``start`` and ``end`` (exclusive) of the passages, counted in words; n_hit: the words in them; items: the ids of
    the benchmark items with a run in the document, as sorted distinct strings. Words are lower-cased runs of letters, digits and
    characters beyond ASCII. Texts without words, nulls too, have no spans. Repeated rows are judged one by one. An item
    without an id marks its words but isn't listed. Other input columns are not used.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text).alias("text"))
    key = ["words", "print", "whole"]
    known = save(_text_runs(items, width, gram, None, []).select("id", F.explode("runs").alias("run"))
                 .select("id", *(f"run.{c}" for c in key)).distinct(), "benchmark-runs")
    short = [r[0] for r in known.where(F.col("words") < width).select("words").distinct().collect()]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    read = save(_text_runs(texts, width, gram, _bit_table(known), short).withColumn("row", F.monotonically_increasing_id()), "document-runs")

    candidates = read.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    hits = save(candidates.join(known.select(*key).distinct(), key, "left_semi"), "leaked-runs")
    of_items = (hits.select("row", *key).distinct().join(known.where("id is not null"), key)
                .groupBy("row").agg(F.sort_array(F.collect_set("id")).alias("items")))
    found = read.select("row", "id", "n_words").join(_spans(hits), "row", "left").join(of_items, "row", "left")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
