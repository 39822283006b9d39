"""Pair search: per group, the first pair of distinct items whose values sum to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_sum_join(items: DataFrame, target: float, group: str = "l_orderkey", pos: str = "l_linenumber",
                  value: str = "l_quantity") -> DataFrame:
    """Smallest ``(i, j)`` with ``i < j`` and ``v_i + v_j == target`` per group.

    Only the two lowest positions of each (group, value) can take part in the
    smallest pair, so items are cut to those two first; the self equi-join on
    ``(group, target - value)`` then emits at most four candidates per value
    pair, never all pairs of a group.
    """
    d = items.select(group, pos, value).where(
        F.col(group).isNotNull() & F.col(pos).isNotNull() & F.col(value).isNotNull()
    ).distinct()
    w = Window.partitionBy(group, value).orderBy(pos)
    lowest = d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2).drop("_r")
    a = lowest.select(F.col(group), F.col(pos).alias("i"), F.col(value).alias("vi"))
    b = lowest.select(F.col(group), F.col(pos).alias("j"), F.col(value).alias("vj"))
    pairs = a.join(b, (a[group] == b[group]) & (b["vj"] == F.lit(target) - a["vi"]), "inner").where(
        (F.col("i") < F.col("j")) & (F.col("vi") + F.col("vj") == F.lit(target))
    ).select(a[group].alias(group), "i", "j")
    return pairs.groupBy(group).agg(F.min(F.struct("i", "j")).alias("p")).select(
        group, F.col("p.i").cast("int").alias("i"), F.col("p.j").cast("int").alias("j")
    )
