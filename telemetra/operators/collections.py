"""Generic keyed reductions and set operations on tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, key: str, value: str, how: str = "max", order: str | None = None,
                  sep: str = " | ") -> DataFrame:
    """Merge values per key: ``max``, ``last`` (greatest ``order`` wins) or ``concat`` (in ``order``).

    All three are grouped aggregates combined map-side; ``concat`` builds the
    ordered text of each key, so it is meant for keys whose values fit one row.
    """
    if how == "max":
        agg = F.max(value)
    elif how == "last":
        agg = F.max_by(value, order)
    elif how == "concat":
        agg = F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY `{order}`)")
    else:
        raise ValueError("how must be 'max', 'last' or 'concat'")
    return df.groupBy(key).agg(agg.alias(value))


def group_into_sets(df: DataFrame, category: str, member: str, domain: DataFrame | None = None) -> DataFrame:
    """Sorted distinct members per category; categories of ``domain`` without members get ``[]``.

    Pairs are made distinct first (map-side), so a dominant category ships one
    row per distinct member, not per input row.
    """
    pairs = df.select(category, member).where(F.col(member).isNotNull()).distinct()
    sets = pairs.groupBy(category).agg(F.array_sort(F.collect_list(member)).alias("members"))
    if domain is None:
        return sets
    return domain.select(category).distinct().join(sets, category, "left").select(
        category, F.coalesce(F.col("members"), F.array().cast(sets.schema["members"].dataType)).alias("members")
    )


def nested_lookup(df: DataFrame, outer: str, inner: str, value: str) -> DataFrame:
    """A two-level lookup: one row per ``outer`` with a map from ``inner`` to ``value``."""
    return df.groupBy(outer).agg(F.map_from_entries(F.collect_list(F.struct(inner, value))).alias("lookup"))


def column_totals(df: DataFrame, column: str, default=0) -> DataFrame:
    """Whole-column sum, minimum and maximum with a default for empty input."""
    d = F.lit(default)
    return df.agg(
        F.coalesce(F.sum(column), d).alias("sum"), F.coalesce(F.min(column), d).alias("min"),
        F.coalesce(F.max(column), d).alias("max"),
    )


def union_tables(tables: list[DataFrame], distinct: bool = False) -> DataFrame:
    """Bag union by column name (missing columns as NULL); set union with ``distinct``."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out.distinct() if distinct else out
