"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by the grid cells of their leading principal coordinates, cell by cell. The sequence is cut
into blocks, neighbouring blocks are joined into wider intervals, and so on up to one interval. The join
starts with the widest interval against itself and descends: two intervals whose bounding boxes are farther apart
than the link distance are skipped with all that lies below them. Blocks that remain are compared exactly. The boxes
have one more side, the length of what the principal axes leave of a vector: these lengths differ by no more than the vectors do.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from telemetra.llm.components import components
from telemetra.llm.tables import save
from telemetra.operators.ranking import global_rank

FAN = 8
STRIP = 512


def usable(vector: str) -> Column:
    """True for vectors whose components are all finite and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame, dims: int, sample: int) -> np.ndarray:
    """The leading principal axes of at most ``sample`` unit vectors (chosen by a hash of the vector)."""
    rows = [r[0] for r in vectors.orderBy(F.xxhash64("vector")).limit(sample).select("vector").collect()]
    unit = _unit(np.array(rows, dtype=np.float64))
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :dims]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1) if isinstance(column, pa.ChunkedArray) else (
        column.flatten().to_numpy().reshape(len(column), -1))


def _grid_cells(classes: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """``classes`` and ``cells``, the grid cells of the leading axes as bytes that sort like the numbers."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                cells = np.clip(np.floor(_unit(_matrix(batch.column("vector")).astype(np.float64)) @ axes / width) + 128, 0, 255).astype(np.uint8)
                yield batch.append_column("cells", pa.array([x.tobytes() for x in cells], pa.binary()))

    return classes.mapInArrow(run, StructType([*classes.schema.fields, StructField("cells", BinaryType())]))


def _blocks(ranked: DataFrame, axes: np.ndarray, block: int) -> DataFrame:
    """One row for each ``block`` vectors of the sequence: ids, copies, unit vectors as bytes, and their bounding box."""

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        raw = _matrix(rows.column("vector"))
        unit = _unit(raw.astype(np.float64))
        inner = unit @ axes
        inner = np.column_stack([inner, np.linalg.norm(unit - inner @ axes.T, axis=1)])
        return pa.table({
            "block": [rows.column("block")[0].as_py()], "ids": [rows.column("id").to_numpy().tobytes()],
            "copies": [rows.column("copies").to_numpy().tobytes()], "vectors": [raw.tobytes()],
            "low": [inner.min(0).tolist()], "high": [inner.max(0).tolist()]},
            schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()),
                              ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    numbered = ranked.withColumn("block", F.floor((F.col("rank") - 1) / block).cast("long"))
    return numbered.select("block", "rank", "id", "copies", "vector").groupBy("block").applyInArrow(
        pack, "block long, ids binary, copies binary, vectors binary, low array<double>, high array<double>")


def _near_blocks(boxes: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs ``p <= q`` of blocks whose boxes are at most ``reach`` apart, found from the widest interval down."""
    levels = max(1, math.ceil(math.log(max(count, 2), FAN)))
    dims = range(len(boxes.select("low").first()[0]))
    sides = [*(F.min(F.col("low")[i]).alias(f"l{i}") for i in dims), *(F.max(F.col("high")[i]).alias(f"h{i}") for i in dims)]

    def level(k: int) -> DataFrame:
        node = F.floor(F.col("block") / FAN**k).cast("long")
        found = boxes.groupBy(node.alias("node")).agg(*sides)
        return found.select("node", F.floor(F.col("node") / FAN).cast("long").alias("parent"),
                            F.array(*(f"l{i}" for i in dims)).alias("low"), F.array(*(f"h{i}" for i in dims)).alias("high"))

    pairs = boxes.sparkSession.range(1).select(F.col("id").alias("p"), F.col("id").alias("q"))
    for k in reversed(range(levels)):
        nodes = level(k)
        one, two = (nodes.select(*(F.col(c).alias(f"{side}_{c}") for c in nodes.columns)) for side in "pq")
        gap = F.zip_with(F.zip_with("p_low", "q_high", lambda a, b: a - b), F.zip_with("q_low", "p_high", lambda a, b: a - b),
                         lambda a, b: F.greatest(a, b, F.lit(0.0)))
        far = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x)
        pairs = pairs.join(one, F.col("p") == F.col("p_parent")).join(two, F.col("q") == F.col("q_parent")).where(
            (F.col("p_node") <= F.col("q_node")) & (far <= reach * reach)).select(F.col("p_node").alias("p"), F.col("q_node").alias("q"))
    return pairs


def _compare(left: tuple, right: tuple | None, least: float) -> list[np.ndarray]:
    """Ids with a link between two blocks (or inside one), how many vectors each links with, and the smallest id it is connected to."""
    ids, copies, x = left
    other_ids, other_copies, y = right or left
    near = np.empty((len(x), len(y)), dtype=bool)
    for at in range(0, len(x), STRIP):
        near[at : at + STRIP] = x[at : at + STRIP] @ y.T >= least
    if right is None:
        np.fill_diagonal(near, False)
    rows, cols = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(rows, cols)]
    row_root, col_root = ids[rows].copy(), other_ids[cols].copy()
    most = np.iinfo(np.int64).max
    while len(rows):
        new_rows = np.minimum(row_root, np.where(near, col_root, most).min(1))
        new_cols = np.minimum(col_root, np.where(near, new_rows[:, None], most).min(0))
        if (new_rows == row_root).all() and (new_cols == col_root).all():
            break
        row_root, col_root = new_rows, new_cols
    found = [ids[rows], near @ other_copies[cols], row_root]
    if right is None:
        return found
    return [np.concatenate(z) for z in zip(found, [other_ids[cols], copies[rows] @ near, col_root], strict=True)]


def _links(pairs: DataFrame, blocks: DataFrame, size: int, kind: str, least: float) -> DataFrame:
    """``id``, ``n`` and ``root`` for every vector with a link, once for each pair of blocks."""
    parts = ("ids", "copies", "vectors")
    sides = [blocks.select(F.col("block").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in parts)) for side in "pq"]
    joined = pairs.join(sides[0], "p").join(sides[1], "q")

    def side(row: dict, name: str) -> tuple:
        vectors = np.frombuffer(row[f"{name}_vectors"], kind).reshape(-1, size).astype(np.float64)
        return np.frombuffer(row[f"{name}_ids"], np.int64), np.frombuffer(row[f"{name}_copies"], np.int64), _unit(vectors)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = _compare(side(row, "p"), side(row, "q") if row["p"] != row["q"] else None, least)
                yield pa.RecordBatch.from_arrays([pa.array(z, pa.int64()) for z in found], names=["id", "n", "root"])

    return joined.mapInArrow(run, "id long, n long, root long")


def _links_of_size(classes: DataFrame, size: int, count: int, kind: str, min_cosine: float, block: int, dims: int, axis_sample: int) -> DataFrame:
    """The links of :func:`_links` among the ``count`` distinct vectors of one length."""
    axes = principal_axes(classes, min(dims, size), axis_sample)
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    ranked = global_rank(_grid_cells(classes.select("id", "copies", "vector"), axes, reach), ["cells", "id"])
    blocks = save(_blocks(ranked, axes, block), "vector-blocks")
    pairs = save(_near_blocks(blocks.select("block", "low", "high"), math.ceil(count / block), reach), "block-pairs")
    return save(_links(pairs, blocks, size, kind, min_cosine), "vector-links")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95,
                 block: int = 2048, dims: int = 16, axis_sample: int = 10_000) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors link if their cosine in double precision is at least ``min_cosine``. ``component_id`` is the smallest
    id reachable over links, ``kept`` marks the row that has it. Vectors of different lengths don't link. Vectors that are null,
    zero, or hold a null or a number that isn't finite link with nothing, like rows with a null id. The principal axes come from
    at most ``axis_sample`` vectors of each length; they only decide what can be skipped, never what links. Other input columns are not used.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"))
    prints = [F.xxhash64(F.lit(k), "vector").alias(f"print_{k}") for k in (1, 2)]
    marked = rows.withColumn("fine", usable("vector") & F.col("id").isNotNull())
    same = ["print_1", "print_2"]
    classes = save(marked.where("fine").select("id", "vector", *prints).groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")), "vector-classes")
    every = marked.select("id", "fine", *(F.when(F.col("fine"), p).alias(n) for p, n in zip(prints, same, strict=True)))
    sizes = classes.groupBy(F.size("vector").alias("size")).count().collect()
    if not sizes:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    kind = {"float": "<f4", "double": "<f8"}[vectors.schema[vector].dataType.elementType.typeName()]
    found = reduce(DataFrame.unionByName, [
        _links_of_size(classes.where(F.size("vector") == size), size, count, kind, min_cosine, block, dims, axis_sample) for size, count in sizes])

    totals = found.groupBy("id").agg(F.sum("n").alias("others"))
    linked = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a != b"))
    of_class = classes.select(*(F.col(c).alias(f"of_{c}") for c in same), F.col("id").alias("first"), "copies")
    known = save(of_class.join(totals.withColumnRenamed("id", "of_id"), F.col("first") == F.col("of_id"), "left")
                 .join(linked, F.col("first") == F.col("node"), "left")
                 .select(*(f"of_{c}" for c in same), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "first").alias("component_id")), "linked-classes")
    result = every.join(known, [F.col(c) == F.col(f"of_{c}") for c in same], "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
