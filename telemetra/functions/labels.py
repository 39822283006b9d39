"""Label-set helpers for metric series: rendering, lookups and anchored matchers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_labels(labels: Column, drop_empty: bool = False) -> Column:
    """``{k="v",...}`` with labels sorted by name (the canonical series identity)."""
    keys = F.array_sort(F.map_keys(labels))
    if drop_empty:
        keys = F.filter(keys, lambda k: F.coalesce(labels[k], F.lit("")) != F.lit(""))
    parts = F.transform(keys, lambda k: F.concat(k, F.lit('="'), F.coalesce(labels[k], F.lit("")), F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def series_name(metric: Column, labels: Column) -> Column:
    """``metric{k="v",...}``."""
    return F.concat(metric, render_labels(labels))


def label(labels: Column, name: str) -> Column:
    """A label's value, ``''`` when absent."""
    return F.coalesce(labels[name], F.lit(""))


def full_match(value: Column, regex: str) -> Column:
    """A fully anchored regular-expression match."""
    return value.rlike(f"^(?:{regex})$")


def without_keys(labels: Column, names: list[str]) -> Column:
    """The label map without the given names."""
    return F.map_filter(labels, lambda k, v: ~k.isin(names))
