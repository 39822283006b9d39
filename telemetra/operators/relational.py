"""Parent/child relations: joins, nesting, flattening, lookups and pagination.

Children are aggregated per parent key *before* joining (one row per parent),
so a parent with two child lists never multiplies one list by the other, and a
parent with very many children costs one partial aggregate, not a fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHILD_TYPE = "array<struct<id:bigint,name:string>>"


def find_by(df: DataFrame, column: str, value) -> DataFrame:
    """Exact equality lookup (no normalisation; NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def join_parent(children: DataFrame, parents: DataFrame, how: str = "inner") -> DataFrame:
    """Each child with its parent's name: ``inner`` (fetch join) or ``left`` (keep orphans)."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    p = parents.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    c = children.select(F.col("id").alias("member_id"), F.col("name").alias("member_name"), "team_id")
    return c.join(p, "team_id", how).select("member_id", "member_name", "team_id", "team_name")


def child_lists(children: DataFrame, name: str) -> DataFrame:
    """``(team_id, name)``: each parent key's children as ``(id, name)`` sorted by id."""
    return children.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").cast("bigint").alias("id"), F.col("name").alias("name")))).alias(name)
    )


def nest_children(parents: DataFrame, children: DataFrame, outer: bool = False) -> DataFrame:
    """One row per parent with its children; inner drops childless parents, outer keeps them with []."""
    lists = child_lists(children, "members")
    p = parents.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    j = p.join(lists, "team_id", "left" if outer else "inner")
    return j.select("team_id", "team_name", F.coalesce(F.col("members"), F.array().cast(CHILD_TYPE)).alias("members"))


def nest_many(parents: DataFrame, members: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Every parent with two child lists, each aggregated separately, then left-joined."""
    p = parents.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    j = p.join(child_lists(members, "members"), "team_id", "left").join(child_lists(sponsors, "sponsors"), "team_id", "left")
    m = F.coalesce(F.col("members"), F.array().cast(CHILD_TYPE))
    s = F.coalesce(F.col("sponsors"), F.array().cast(CHILD_TYPE))
    return j.select("team_id", "team_name", m.alias("members"), s.alias("sponsors"),
                    F.size(m).alias("member_count"), F.size(s).alias("sponsor_count"))


def flatten_children(nested: DataFrame) -> DataFrame:
    """Nested lists back to child rows with the parent key and 0-based position."""
    return nested.select("team_id", F.posexplode("members").alias("position", "m")).select(
        "team_id", F.col("position").cast("int").alias("position"),
        F.col("m.id").alias("member_id"), F.col("m.name").alias("member_name"),
    )


def paginate(df: DataFrame, order_by: list[str], page: int, size: int) -> DataFrame:
    """Zero-based page ``page`` of ``size`` rows in ``order_by`` order, plus the total row count.

    The page is a top-k (``TakeOrderedAndProject``-style sort with offset), the
    total a scalar subquery; no single-partition window over the whole table.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    total = df.select(F.count(F.lit(1))).scalar()
    return df.orderBy(*order_by).offset(page * size).limit(size).withColumn("total", total)


def paginate_parents(parents: DataFrame, children: DataFrame, page: int, size: int, inner: bool = True) -> DataFrame:
    """A page of parents (counting parents, not child rows), each with all its children.

    Parents are paged first (``left_semi`` for the inner form) and only the page's
    parents are nested, so a page never splits a parent's children.
    """
    p = parents
    if inner:
        p = p.join(children.where(F.col("team_id").isNotNull()).select(F.col("team_id").alias("id")), "id", "left_semi")
    total = p.select(F.count(F.lit(1))).scalar()
    page_rows = p.orderBy("id").offset(page * size).limit(size)
    kids = children.join(page_rows.select(F.col("id").alias("team_id")), "team_id", "left_semi")
    return nest_children(page_rows, kids, outer=not inner).withColumn("total_teams", total)
