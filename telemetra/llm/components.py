"""Connected components of a link table, by alternating star steps.

Each round rewires every node to the smallest node it can see: first the larger neighbours of each
node, then the smaller ones. The number of links never grows and the rounds are logarithmic in
the longest path. No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import save


def _least_neighbour(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``least``, the smallest of its neighbours and itself (written, so that a join
    with it may split the rows of a node with very many links)."""
    return save(links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("least")), name)


def _settled(links: DataFrame) -> bool:
    """True when every node has one link to a smaller node, and that node none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("x"))
    return ends.select("x.*").groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Direction, repeats and self-links don't matter; links with a null end are ignored.
    """
    now = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a > b").distinct(), "links")
    for _ in range(max_rounds):
        if _settled(now):
            break
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both, "least")
        larger = save(both.where("b > a").join(least, F.col("a") == F.col("node"))
                      .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "large-star")
        least = _least_neighbour(larger, "least")
        joined = larger.join(least, F.col("a") == F.col("node"))
        now = save(joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                   F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                   .select("x.*").where("a > b").distinct(), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
