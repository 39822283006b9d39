"""Mixing sources to target weights: a temperature on token shares, realised as permuted blocks.

A source with ``t`` tokens gets a weight in proportion to ``t ** exponent``. An exponent of 1 keeps the natural
shares, 0 makes all sources equal. The exponent is bisected until the mix has a wanted entropy, or until no
source is repeated more often than allowed. Sources are cut into blocks of about equal size; each
pass over a source takes its blocks in a new seeded order, the last pass only as many as the budget asks for.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from telemetra.llm.tables import save

WORDS = r"[^\x20\x09-\x0D]+"


def word_tokens(text: str = "text") -> Column:
    """Words of a text as its size in tokens (null: none)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def weights_at(sizes: list[float], exponent: float) -> list[float]:
    """Normalised weights ``size ** exponent``; a source without tokens has weight 0."""
    top = max(sizes)
    raw = [(x / top) ** exponent if x > 0 else 0.0 for x in sizes]
    return [x / sum(raw) for x in raw]


def entropy(weights: list[float]) -> float:
    """Entropy in nats."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def repetition(sizes: list[float], weights: list[float], budget: float | None) -> list[float]:
    """Passes over each source; without a budget the least repeated source is taken exactly once."""
    per_token = [w / x if x > 0 else 0.0 for w, x in zip(weights, sizes, strict=True)]
    total = budget or 1 / min(x for x in per_token if x > 0)
    return [x * total for x in per_token]


def _least(fits: Callable[[float], bool], high: float) -> float:
    """The smallest exponent from 0 to ``high`` that fits (all larger ones do too), else ``high``."""
    low = 0.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def fit_exponent(sizes: list[float], max_repetition: float | None = None, target_entropy: float | None = None,
                 budget: float | None = None) -> float:
    """The flattest mix whose entropy is at most ``target_entropy`` and whose passes are at most ``max_repetition``.

    Exponents above 1 favour large sources beyond their natural share, for entropies below the natural one. Without such a
    mix it is an error.
    """

    def passes(exponent: float) -> float:
        return max(repetition(sizes, weights_at(sizes, exponent), budget))

    exponent = 0.0
    if target_entropy is not None:
        exponent = _least(lambda x: entropy(weights_at(sizes, x)) <= target_entropy, 100.0)
        if entropy(weights_at(sizes, exponent)) > target_entropy + 1e-9:
            raise ValueError(f"no mix of these sources has an entropy of {target_entropy}")
    if max_repetition is not None:
        exponent = max(exponent, _least(lambda x: passes(x) <= max_repetition, 1.0))
        if passes(exponent) > max_repetition * (1 + 1e-9):
            raise ValueError(f"this mix needs {passes(exponent):.3g} passes over a source; {max_repetition} are allowed")
    return exponent


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source: str = "source", tokens: Column | None = None,
                max_repetition: float | None = 1.5, target_entropy: float | None = None, budget: float | None = None,
                block_tokens: int = 1_000_000, least_blocks: int = 64, seed: int = 7) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for, and ``mix_epoch``, ``mix_block``, ``mix_turn``.

    ``mix_turn`` (0 to 1) is the place in the schedule of its source: in the order of ``mix_turn``, every stretch
    has the target weights, up to a block. A block has about ``block_tokens`` tokens, or less for sources that would
    have fewer than ``least_blocks``. Without a ``budget`` of tokens every document occurs at least once.
    Null is a source like any other. Documents without tokens occur once. Input columns with the names of
    the added ones are replaced. One row for each source, not document, is gathered on the driver.
    """
    added = ["mix_epoch", "mix_block", "mix_turn"]
    size = word_tokens() if tokens is None else tokens
    base = docs.drop(*added)
    sized = save(base.select(id_col, F.col(source).alias("_source"), size.cast("long").alias("_size")), "sizes")
    by_source = [(r["_source"], r["n"] or 0) for r in sized.groupBy("_source").agg(F.sum("_size").alias("n")).collect()]
    spark = docs.sparkSession
    sizes = [float(n) for _, n in by_source]
    if not any(sizes):
        return base.select("*", F.lit(0).alias("mix_epoch"), F.lit(0).alias("mix_block"), F.lit(0.0).alias("mix_turn"))
    weights = weights_at(sizes, fit_exponent(sizes, max_repetition, target_entropy, budget))
    passes = repetition(sizes, weights, budget)
    plan = F.broadcast(spark.createDataFrame(
        [(s, int(n), max(least_blocks, math.ceil(n / block_tokens)), float(p) if n else 1.0) for (s, n), p in zip(by_source, passes, strict=True)],
        docs.select(F.col(source).alias("_of")).schema.add("_total", "long").add("_blocks", "integer").add("_passes", "double")))

    def placed(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.col("_blocks")).cast("int")
        return rows.join(plan, F.col(name).eqNullSafe(F.col("_of"))).withColumn("mix_block", block)

    blocks = placed(sized, "_source").groupBy("_of", "_total", "_passes", "mix_block").agg(F.sum("_size").alias("block_size"))
    epochs = blocks.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_passes").cast("int") - 1, F.lit(0)))))
    order = Window.partitionBy("_of", "mix_epoch").orderBy(F.xxhash64(F.lit(seed), "mix_epoch", "mix_block"), "mix_block")
    before = F.coalesce(F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.least(F.col("_passes") - F.col("mix_epoch"), F.lit(1.0))
    turn = F.least((F.col("mix_epoch") + F.col("before") / F.greatest("_total", F.lit(1))) / F.col("_passes"), F.lit(1.0))
    schedule = save(epochs.withColumn("before", before)
                    .where((F.col("before") < share * F.col("_total")) | ((F.col("block_size") == 0) & (F.col("mix_epoch") == 0)))
                    .select(F.col("_of").alias("_in"), F.col("mix_block").alias("_in_block"), "mix_epoch", turn.alias("mix_turn")), "schedule")
    rows = placed(base, source).join(schedule, F.col("_of").eqNullSafe(F.col("_in")) & (F.col("mix_block") == F.col("_in_block")))
    return rows.select(*base.columns, *added)
