"""How far two samples of a value are apart, for many values at once.

Equal values are first counted together. The distinct ones are sorted over all tasks by range, so that no task holds
all values of one group; running counts within a range start from the totals of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import ensure_checkpoint_dir


def distribution_drift(values: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: values and mean of the current and the baseline sample, and the distance of their distributions.

    ``values`` holds ``groups``, ``current`` (else baseline) and a double ``value``; nulls don't count. ``drift`` is the
    greatest difference, over all x, of the shares of values up to x; null when a sample is empty.
    """
    ensure_checkpoint_dir(values.sparkSession)
    counted = values.where(F.col("value").isNotNull()).groupBy(*groups, "value").agg(
        F.count_if("current").alias("cur"), F.count_if(~F.col("current")).alias("base"))
    ranged = counted.repartitionByRange(*groups, "value").withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    per_range = ranged.groupBy(*groups, "_range").agg(
        *(F.sum(c).alias(f"{c}_n") for c in ("cur", "base")),
        *(F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in ("cur", "base")))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    starts = per_range.select(
        *groups, "_range",
        *(F.coalesce(F.sum(f"{c}_n").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("cur", "base")),
        *(F.sum(f"{c}_{x}").over(whole).alias(f"{c}_{x}") for c in ("cur", "base") for x in ("n", "sum")))

    upto = Window.partitionBy(*groups, "_range").orderBy("value")
    running = ranged.select(*groups, "_range", *(F.sum(c).over(upto).alias(f"{c}_upto") for c in ("cur", "base")))
    share = {c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_upto"), F.col(f"{c}_n")) for c in ("cur", "base")}
    return running.join(starts, [*groups, "_range"]).groupBy(*groups).agg(
        F.max("cur_n").alias("current_values"), F.max("base_n").alias("baseline_values"),
        F.try_divide(F.max("cur_sum"), F.max("cur_n")).alias("current_mean"),
        F.try_divide(F.max("base_sum"), F.max("base_n")).alias("baseline_mean"),
        F.max(F.abs(share["cur"] - share["base"])).alias("drift"))
