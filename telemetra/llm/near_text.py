"""Near-duplicate texts by SetSketch registers, bands, a likelihood estimate and an exact check.

A text is the set of its word shingles. Steps:

1. Every text gets a fingerprint of its set and ``bands * rows`` SetSketch registers: truncated minima on
   an exponential scale, so that sketches of parts merge by taking the larger register.
2. Texts with equal sets are one class from here on, however many copies there are.
3. Classes that agree in all registers of a band are put in one neighbourhood. Each class is linked to the
   smallest class of its band only, so the number of rows stays in proportion to the input.
4. Within a neighbourhood the likelihood of both sketches, given the sizes of both sets, picks the
   pairs worth checking. Their full shingle sets decide; pairs that are already connected are skipped. A large neighbourhood is
   cut into blocks, and each block is compared within itself and with the neighbourhood's first text. Only texts that are
   still apart from the bulk of it are then compared with every block.
5. Components of the confirmed links give each text its class id.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.tables import maybe_in, save, temporary
from telemetra.llm.words import ODD, flat_text, mix, shingles, slices, split_words


class NearText(NamedTuple):
    """Parameters: texts link if ``100 * common >= percent * union`` of their ``width``-word shingles.

    With 24 bands of 4 registers, a pair at 80 % is missed by all bands once in 300,000 cases. ``base`` is
    the step of the exponential scale; ``block`` bounds the texts that one task compares.
    """

    width: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 4
    base: float = 1.001
    block: int = 512


def _seeds(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * ODD) | np.uint64(1)


def registers(minima: np.ndarray, base: float) -> np.ndarray:
    """SetSketch registers of uniform 32-bit minima: ``1 - log_base`` of the exponential minimum, truncated to 16 bits."""
    exponential = -np.log1p(-(minima.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / math.log(base)), 0, 65535).astype("<u2")


def sketch(sets: np.ndarray, offsets: np.ndarray, count: int, base: float) -> np.ndarray:
    """One row of ``count`` registers for each run of hashes ``sets[offsets[i]:offsets[i + 1]]``; 0 for an empty run."""
    full = np.diff(offsets) > 0
    out = np.zeros((len(full), count), dtype="<u2")
    if full.any():
        low = (sets >> np.uint64(32)).astype(np.uint32)
        high = (sets & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
        for k, seed in enumerate(_seeds(count)):
            x = (low ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32((int(seed) >> 32) | 1) + high * np.uint32(2 * k + 1)
            x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            x ^= x >> np.uint32(13)
            out[full, k] = registers(np.minimum.reduceat(x, offsets[:-1][full]), base)
    return out


def likely_share(equal: np.ndarray, larger: np.ndarray, smaller: np.ndarray, size: int, sizes: np.ndarray, base: float) -> np.ndarray:
    """Jaccard similarity of a set of ``size`` elements and others of ``sizes`` that best explains their registers.

    Let ``u`` and ``v`` be the shares of both sizes in their sum. At a similarity of ``J``, a register of the first set is larger
    with a chance of ``u - v * J``, smaller with ``v - u * J``, and equal with ``J``. The multinomial likelihood of the three counts
    peaks at a root of a quadratic. Registers that agree by rounding only are few at a fine ``base``; they are taken off first.
    """
    by_rounding = np.minimum((base - 1) / 2 * np.minimum(larger, smaller), equal)
    equal, larger, smaller = equal - by_rounding, larger + by_rounding / 2, smaller + by_rounding / 2
    u = size / (size + sizes)
    v = 1 - u
    a = u * v * (equal + larger + smaller)
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def _sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other."""
    flat, offsets = flat_text(text, lower=True)
    runs, where = shingles(split_words(flat, offsets), width)
    parts = [np.unique(runs[a:b]) for a, b in zip(where[:-1], where[1:], strict=True)]
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)


def text_sketches(docs: DataFrame, id_col: str, text: str, how: NearText) -> DataFrame:
    """``id``, ``n_shingles``, ``print_1``, ``print_2`` (128-bit fingerprint of the set) and ``sketch`` of every text."""
    schema = "id long, n_shingles long, print_1 long, print_2 long, sketch binary"

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets, offsets = _sets(part.column("text"), how.width)
                total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets * k), dtype=np.uint64)]) for k in _seeds(2)]
                prints = [(t[offsets[1:]] - t[offsets[:-1]]).view(np.int64) for t in total]
                found = sketch(sets, offsets, how.bands * how.rows, how.base)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(offsets)), *map(pa.array, prints), pa.array([x.tobytes() for x in found], pa.binary())],
                    names=["id", "n_shingles", "print_1", "print_2", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def _band_keys(classes: DataFrame, how: NearText) -> DataFrame:
    """``key`` (band and its registers) and ``id`` of every class and band."""
    size = 2 * how.rows
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", i * size + 1, size)) for i in range(how.bands)))
    return classes.select("id", F.explode(keys).alias("key"))


def _forest(sketches: np.ndarray, sets: list[np.ndarray], halves: np.ndarray, how: NearText) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a block pair, the first text that confirmed links connect it with.

    halves: 0 or 1 for texts of the first or second block; two texts of the same half are compared only
    when there is one half.
    """
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    left, right = [], []
    margin = 4 * math.sqrt(how.percent / 100 * (1 - how.percent / 100) / sketches.shape[1])
    both = halves.any() and not halves.all()
    for i in range(count - 1):
        other = np.arange(i + 1, count)
        if both:
            other = other[halves[other] != halves[i]]
        one, two = sketches[i], sketches[other]
        equal, larger = (one == two).sum(1), (one > two).sum(1)
        near = likely_share(equal, larger, len(one) - equal - larger, sizes[i], sizes[other], how.base) >= how.percent / 100 - margin
        left.append(np.full(int(near.sum()), i))
        right.append(other[near])
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (left, right))
    root = np.arange(count)
    while len(a):
        # one untried pair for each text at a time; the others may be connected by then
        first = np.unique(b, return_index=True)[1]
        for k in first:
            x, y = sets[a[k]], sets[b[k]]
            if root[a[k]] == root[b[k]]:
                continue
            small, large = sorted((len(x), len(y)))
            if 100 * small < how.percent * large:
                continue
            common = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * common >= how.percent * (len(x) + len(y) - common):
                low, high = sorted((root[a[k]], root[b[k]]))
                root[root == high] = low
        left_over = np.ones(len(a), dtype=bool)
        left_over[first] = False
        left_over &= root[a] != root[b]
        a, b = a[left_over], b[left_over]
    return root


def _confirmed(members: DataFrame, how: NearText) -> DataFrame:
    """Links ``a``, ``b`` that connect the texts of each block pair as all its confirmed links do.

    members: ``pair`` (key of the block pair), ``half``, ``id``, ``sketch``, ``text``.
    """

    def links(group: list[tuple]) -> tuple[list[int], list[int]]:
        ids = [x[0] for x in group]
        sets, offsets = _sets(pa.array([x[3] for x in group], pa.large_string()), how.width)
        each = [sets[p:q] for p, q in zip(offsets[:-1], offsets[1:], strict=True)]
        root = _forest(np.array([np.frombuffer(x[2], "<u2") for x in group]), each, np.array([x[1] for x in group]), how)
        joined = [i for i, r in enumerate(root) if r != i]
        return [ids[i] for i in joined], [ids[root[i]] for i in joined]

    def run(batches):
        key, group = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("pair", "id", "half", "sketch", "text")]
            a, b = [], []
            for pair, *row in zip(*columns, strict=True):
                if pair != key and group:
                    found = links(group)
                    a, b, group = a + found[0], b + found[1], []
                key = pair
                group.append(tuple(row))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        if group:
            a, b = links(group)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return members.repartition("pair").sortWithinPartitions("pair", "id").mapInArrow(run, "a long, b long")


def _in_blocks(near: DataFrame, block: int) -> DataFrame:
    """``near(component, node)`` with ``blocks``, their number in the neighbourhood, and ``own``, that of the node."""
    sizes = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    several = save(sizes.where("blocks > 1"), "blocks")
    placed = near.join(several, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _first_pairs(placed: DataFrame) -> DataFrame:
    """``id``, ``pair`` and ``half``: each block with the neighbourhood's first text, which is ``component``."""
    own = F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    return placed.select(F.col("node").alias("id"), "component", F.explode(own).alias("at")).select(
        "id", F.xxhash64("component", "at").alias("pair"), F.lit(0).alias("half"))


def _other_pairs(placed: DataFrame, linked: DataFrame, block: int) -> DataFrame:
    """The same for texts of several blocks that are still apart from the largest group: they meet all blocks."""
    group = F.coalesce("root", "node")
    grouped = placed.where("blocks > 1").join(linked.select(F.col("node").alias("of"), F.col("component").alias("root")), F.col("node") == F.col("of"), "left")
    grouped = grouped.select("component", "node", "blocks", "own", group.alias("root"))
    bulk = (grouped.groupBy("component", "root").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.col("component").alias("c")).agg(F.max_by("root", F.struct("n", "root")).alias("bulk")))
    apart = save(grouped.join(bulk, (F.col("component") == F.col("c")) & (F.col("root") != F.col("bulk"))).select("component", "node", "blocks"), "apart")
    loose = save(apart.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("loose")), "loose")
    at = F.pmod(F.xxhash64(F.lit(1), "node"), F.col("loose")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    ones = apart.join(loose, "component").select("component", "node", at.alias("one"), F.explode(every).alias("two"), F.lit(0).alias("half"))
    others = placed.join(loose, "component").select("component", "node", F.explode(F.sequence(F.lit(0), F.col("loose") - 1)).alias("one"), F.col("own").alias("two"), F.lit(1).alias("half"))
    return ones.unionByName(others).select(F.col("node").alias("id"), F.xxhash64("component", "one", "two").alias("pair"), "half")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", how: NearText = NearText()) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between near-duplicate texts, ``kept`` marks the
    row that has it. Texts without words (nulls too) link with nothing. Rows with a null id come back as they
    are, alone and kept. A repeated id is one document with several texts: its rows share one component, and
    all of them are kept if it is the smallest. Other input columns are not used.
    """
    sketches = save(text_sketches(docs, id_col, text, how), "sketches")
    full = sketches.where("n_shingles > 0 and id is not null")
    same_set = ["n_shingles", "print_1", "print_2"]
    classes = save(full.groupBy(*same_set).agg(F.min("id").alias("first"), F.min_by("sketch", "id").alias("sketch")), "classes")
    firsts = classes.select(F.col("first").alias("id"), "sketch")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = save(pairs, name)
        wanted = maybe_in(texts, "id", pairs).where("maybe").drop("maybe")
        return save(_confirmed(pairs.join(firsts, "id").join(wanted, "id"), how), f"{name}-links")

    with temporary(docs.sparkSession):
        keys = _band_keys(firsts, how)
        least = save(keys.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "least"), "bands")
        near = components(keys.join(least, "key").select(F.col("id").alias("a"), F.col("least").alias("b")).where("a > b"))
        placed = save(_in_blocks(near, how.block), "neighbourhoods")
        links = confirmed(_first_pairs(placed), "pairs")
        if not placed.where("blocks > 1").isEmpty():
            links = links.unionByName(confirmed(_other_pairs(placed, components(links), how.block), "other-pairs"))
        linked = save(components(links), "linked", keep=True)

    of_class = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        *(F.col(c).alias(f"of_{c}") for c in same_set), F.coalesce("component", "first").alias("component"))
    on = [F.col(c) == F.col(f"of_{c}") for c in same_set]
    found = sketches.join(of_class, on, "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
