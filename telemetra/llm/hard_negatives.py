"""Hard negatives of anchor vectors by a threshold join.

Two windows of scores are filled for each anchor: the best rows of its own label (positives), and for each positive the best
rows of other labels that score a given share of it (negatives). A search works like this:

1. The rows are dealt into parts of bounded size; each part gets a copy of the anchors that still have open windows.
2. A part indexes only the leading dimensions of its rows: those beyond are left out where the norm of the rest is too small to
   reach the threshold by itself.
3. The index gives partial scores. A pair goes on only if the norms of the remaining dimensions could lift it to the anchor's threshold,
   which rises as the window fills. Pairs that go on get their whole score.
4. Anchors whose windows are not full come back with half the threshold, at last with none, so every result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import save

PART_ROWS = 100_000
TILE = 2048
BLOCK = 256
STEPS = 8
ROUNDS = 3
NO_LIMIT = 1 << 62


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``anchor``, ``vector`` (components times ``scale``, rounded down, as bytes) and its ``norm``.

    Rows with a null in id, label, vector or any component, or with a component that isn't finite, are left out.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("vector")))
            column = batch.column("vector")
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
            vectors = np.split(flat, ends[:-1]) if len(column) else []
            fine = np.array([bool(np.isfinite(x).all()) for x in vectors], dtype=bool)
            whole = [np.clip(np.floor(x * scale), -(2**31), 2**31 - 1) for x, ok in zip(vectors, fine, strict=True) if ok]
            kept = batch.filter(pa.array(fine))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in ("id", "label", "anchor")), pa.array([x.astype("<i4").tobytes() for x in whole], pa.binary()),
                 pa.array([float(np.linalg.norm(x)) for x in whole], pa.float64())], names=["id", "label", "anchor", "vector", "norm"])

    return rows.where("id is not null and label is not null").mapInArrow(run, "id long, label long, anchor boolean, vector binary, norm double")


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    parts = [np.frombuffer(x, "<i4") for x in vectors.to_pylist()]
    out = np.zeros((len(parts), max([width, *map(len, parts)])))
    for row, x in zip(out, parts, strict=True):
        row[: len(x)] = x
    return out


class Index:
    """The rows of one part, by their leading dimensions.

    reach: no anchor asks for a score below ``reach`` times its own norm. The rest of a row whose norm is
    below that can't reach the threshold by itself, so it is not indexed.
    """

    def __init__(self, rows: pa.Table, reach: float):
        vectors = _matrix(rows.column("vector").combine_chunks())
        self.order = np.argsort(-(vectors**2).sum(0), kind="stable")
        vectors = vectors[:, self.order]
        self.cuts = np.unique(np.linspace(0, vectors.shape[1], STEPS + 1).astype(int))
        rest = np.stack([np.sqrt((vectors[:, c:] ** 2).sum(1)) for c in self.cuts], 1)
        depth = np.argmax((rest < reach) | (self.cuts == self.cuts[-1]), 1)
        by_depth = np.argsort(depth, kind="stable")
        self.vectors, self.rest, self.depth = vectors[by_depth], rest[by_depth], depth[by_depth]
        self.ids, self.labels = (rows.column(c).to_numpy()[by_depth] for c in ("id", "label"))

    def best(self, anchors: pa.RecordBatch, same: bool, count: int) -> list[np.ndarray]:
        """Number of the anchor and window, score and id of the best ``count`` rows of each window."""
        given = _matrix(anchors.column("vector"), len(self.order))
        vectors = given[:, : len(self.order)][:, self.order]
        labels, ids = (anchors.column(c).to_numpy() for c in ("label", "id"))
        windows = anchors.column("windows")
        of = np.repeat(np.arange(len(ids)), pc.list_value_length(windows).to_numpy())
        number, low, high = (windows.flatten().field(c).to_numpy() for c in ("number", "low", "high"))
        low, most = low.copy(), int(np.bincount(of).max())
        slots = np.full((len(ids), most), len(of))
        slots[of, self._place(of)] = np.arange(len(of))
        best = [np.zeros(0, np.int64) for _ in range(3)]
        for at in range(0, len(self.ids), TILE):
            tile = slice(at, at + TILE)
            step = int(self.depth[tile].max())
            cut = self.cuts[step]
            partial = self.vectors[tile, :cut] @ vectors[:, :cut].T
            least = np.full(len(ids), np.inf)
            np.minimum.at(least, of, low.astype(np.float64))
            could = partial + self.rest[tile, step, None] * np.sqrt((vectors[:, cut:] ** 2).sum(1)) >= least - 0.5
            alike = self.labels[tile, None] == labels
            row, anchor = np.nonzero(could & (alike & (self.ids[tile, None] != ids) if same else could & ~alike))
            left = np.einsum("ij,ij->i", self.vectors[tile, cut:][row], vectors[:, cut:][anchor])
            score = np.rint(partial[row, anchor] + left).astype(np.int64)
            found = [best]
            for k in range(most):
                window = slots[anchor, k]
                fits = window < len(of)
                fits[fits] = (score[fits] >= low[window[fits]]) & (score[fits] <= high[window[fits]])
                found.append([window[fits], score[fits], self.ids[tile][row[fits]]])
            if sum(len(x[0]) for x in found[1:]):
                best = self._first([np.concatenate(x) for x in zip(*found, strict=True)], count)
                last = self._place(best[0]) == count - 1
                low[best[0][last]] = best[1][last]
        return [of[best[0]], number[best[0]], best[1], best[2]]

    def _first(self, found: list[np.ndarray], count: int) -> list[np.ndarray]:
        """The first ``count`` of each window: higher scores, then smaller ids."""
        order = np.lexsort((found[2], -found[1], found[0]))
        found = [x[order] for x in found]
        first = self._place(found[0]) < count
        return [x[first] for x in found]

    @staticmethod
    def _place(groups: np.ndarray) -> np.ndarray:
        """Place of each entry in its group, from 0; equal entries stand together."""
        return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _search(rows: DataFrame, anchors: DataFrame, parts: int, reach: float, same: bool, count: int) -> DataFrame:
    """``anchor``, ``number``, ``score``, ``id``: the best rows of each window of ``anchors(row, id, label, vector, windows)``."""
    shape = "array<struct<number:int,low:long,high:long>>"
    index = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"), F.lit(-1).cast("long").alias("row"),
                        "id", "label", "vector", F.lit(None).cast(shape).alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "row", "id", "label", "vector", "windows")

    def run(batches) -> Iterator[pa.RecordBatch]:
        part, waiting, index = None, [], None
        for batch in batches:
            kind = batch.column("part").to_numpy().astype(np.int64) * 2 + (batch.column("row").to_numpy() >= 0)
            starts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                piece = batch.slice(a, b - a)
                if not len(piece):
                    continue
                if kind[a] // 2 != part:
                    part, waiting, index = kind[a] // 2, [], None
                if kind[a] % 2 == 0:
                    waiting.append(piece)
                    continue
                if index is None:
                    if not waiting:
                        continue
                    index, waiting = Index(pa.Table.from_batches(waiting), reach), []
                for at in range(0, len(piece), BLOCK):
                    block = piece.slice(at, BLOCK)
                    anchor, number, score, found = index.best(block, same, count)
                    yield pa.RecordBatch.from_arrays([block.column("row").take(pa.array(anchor)), *map(pa.array, (number, score, found))],
                                                     names=["anchor", "number", "score", "id"])

    dealt = index.unionByName(asked).repartition(parts, "part").sortWithinPartitions("part", "row")
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(run, "anchor long, number int, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def _fill(rows: DataFrame, anchors: DataFrame, parts: int, same: bool, count: int) -> DataFrame:
    """The whole result of :func:`_search` for ``windows(number, start, floor, high)``.

    The threshold of a window begins at ``start``, is halved in each round, and ends at ``floor``.
    """
    done = []
    for turn in range(ROUNDS):
        def low(w: Column, turn: int = turn) -> Column:
            return w["floor"] if turn == ROUNDS - 1 else F.greatest(w["floor"], (w["start"] / 2**turn).cast("long"))

        asked = anchors.withColumn("windows", F.transform("windows", lambda w: F.struct(w["number"], low(w).alias("low"), w["high"])))
        least = F.array_min(F.transform("windows", lambda w: w["low"])) / F.greatest("norm", F.lit(1.0))
        reach = asked.agg(F.min(least)).first()[0]
        if reach is None:
            break
        found = save(_search(rows, asked, parts, reach, same, count), "windows")
        if turn == ROUNDS - 1:
            done.append(found)
            break
        full = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
        filled = F.coalesce("n", F.lit(0)) == count * F.size("windows")
        ended = F.forall("windows", lambda w: low(w) == w["floor"])
        judged = save(anchors.join(full, F.col("row") == F.col("anchor"), "left").withColumn("open", ~(filled | ended)).drop("n", "anchor"), "anchors")
        done.append(found.join(judged.where("open").select("row"), F.col("anchor") == F.col("row"), "left_anti"))
        anchors = judged.where("open").drop("open")
    whole = done[0] if done else rows.sparkSession.createDataFrame([], "anchor long, number int, score long, id long, rank int")
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down. Higher scores
    come first, then smaller ids. Anchors are the rows for which ``anchor`` is true; their positives are the first
    ``positives`` other rows of their label. For each positive there are up to ``negatives`` rows of other labels, the first whose
    scores lie in ``band``, in percent of the positive's score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. A shorter vector counts as
    ended by zeros. Rows with a repeated id are rows of their own, but never positives of each other. Scores
    are exact below 2 ** 53. Other input columns are not used.
    """
    spark = vectors.sparkSession
    used = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label).alias("hashed"), F.col(label).isNotNull().alias("has"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).alias("vector"))
    used = used.select("id", F.when(F.col("has"), F.col("hashed")).alias("label"), "anchor", "vector")
    rows = save(_usable(used, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    count, norm = rows.agg(F.count(F.lit(1)), F.coalesce(F.avg("norm"), F.lit(0.0))).first()
    parts = max(2 * spark.sparkContext.defaultParallelism, math.ceil(count / PART_ROWS))

    anchors = rows.where("anchor").select("row", "id", "label", "vector", "norm")

    def window(number: Column, start: Column, floor: Column, high: Column) -> Column:
        return F.struct(number.cast("int").alias("number"), start.cast("long").alias("start"), floor.cast("long").alias("floor"), high.cast("long").alias("high"))

    own = anchors.withColumn("windows", F.array(window(F.lit(0), F.col("norm") * norm / 2, F.lit(-NO_LIMIT), F.lit(NO_LIMIT))))
    friends = save(_fill(rows, own, parts, True, positives).select(
        F.col("anchor").alias("of"), F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    floor, high = F.ceil(score * band[0] / 100), F.floor(score * band[1] / 100)
    wanted = friends.where(floor <= high).groupBy("of").agg(F.sort_array(F.collect_list(window(F.col("place"), score * 0.8, floor, high))).alias("windows"))
    found = _fill(rows, save(anchors.join(wanted, F.col("row") == F.col("of")).drop("of"), "bands"), parts, False, negatives)
    ids = anchors.select("row", F.col("id").alias("anchor_id"))
    return (found.join(friends, (F.col("anchor") == F.col("of")) & (F.col("number") == F.col("place"))).join(ids, F.col("anchor") == F.col("row"))
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
