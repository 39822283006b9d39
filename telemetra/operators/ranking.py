"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the frame is range-partitioned by the sort (``orderBy``), materialised
with a reliable checkpoint so the numbering is stable if a task is retried,
numbered within each partition, and shifted by the row counts of the earlier
partitions (a table with one row per partition, tiny by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    local_mask = (1 << _LOCAL_BITS) - 1
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return ranked.select(
        *df.columns, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(local_mask)) + 1).cast("bigint").alias(name)
    )
