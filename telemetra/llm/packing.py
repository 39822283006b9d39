"""Packing texts into padded batches with optimal length buckets.

A histogram of all lengths decides the bucket bounds: dynamic programming finds those with the least padding.
Inside a bucket, texts are put into batches that hold as many of them as a token budget allows. The batches can be had as
places only, or filled with token ids and masks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructType

from telemetra.llm.mixing import word_tokens
from telemetra.llm.tables import save
from telemetra.llm.token_files import encoder_for

#: Batches that one task fills at most from one chunk.
CHUNK_BATCHES = 256
#: The columns that name a batch.
PLACE = ("padded_length", "_chunk", "_batch")


def length_bin(length: Column) -> Column:
    """``length`` rounded up by less than 1/64 of it, so that even huge ranges have few thousand different bins."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 6, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_bounds(bins: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds out of ``bins`` that minimise ``sum(count * (bound - bin))``; the largest bin is one."""
    order = np.argsort(bins)
    length, count = np.array(bins, dtype=np.float64)[order], np.array(counts, dtype=np.float64)[order]
    rows, filled = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(count * length)])
    n = len(length)
    best, choices = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        now, chosen = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        now[0] = 0.0
        for end in range(1, n + 1):
            cost = best[:end] + length[end - 1] * (rows[end] - rows[:end]) - (filled[end] - filled[:end])
            chosen[end] = int(np.argmin(cost))
            now[end] = cost[chosen[end]]
        best = now
        choices.append(chosen)
    bounds, end = [], n
    for chosen in reversed(choices):
        if end:
            bounds.append(int(length[end - 1]))
            end = chosen[end]
    return sorted(bounds)


def place_in_batches(sized: DataFrame, id_col: str, budget: int, buckets: int, chunk_rows: int, seed: int) -> DataFrame:
    """``sized`` with ``padded_length``, ``_chunk``, ``_batch`` and ``slot``, from its columns ``id_col``, ``n_tokens`` and ``_at``, a row number."""
    bins = sized.groupBy(length_bin(F.col("n_tokens")).alias("bin")).agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n")).collect()
    counts = {r["longest"]: r["n"] for r in bins}
    bounds = best_bounds(list(counts), list(counts.values()), buckets) if counts else [0]
    upper = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda x: x >= F.col("n_tokens")), 1).cast("long")
    low, chunks, room = -1, [], []
    for bound in bounds:
        rows = sum(n for b, n in counts.items() if low < b <= bound)
        fit = max(1, budget // max(bound, 1))
        chunks.append(F.when(F.col("padded_length") == bound, max(1, -(-rows // min(chunk_rows, CHUNK_BATCHES * fit)))))
        room.append(F.when(F.col("padded_length") == bound, fit))
        low = bound
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col("_at"))
    dealt = sized.withColumns({"padded_length": upper, "_key": key}).withColumns(
        {"_chunk": F.pmod(F.shiftright("_key", 16), F.coalesce(*chunks)), "_room": F.coalesce(*room)})
    order = Window.partitionBy("padded_length", "_chunk").orderBy("_key", "_at")
    placed = dealt.withColumn("_row", F.row_number().over(order) - 1)
    return placed.withColumns({"_batch": F.floor(F.col("_row") / F.col("_room")), "slot": (F.col("_row") % F.col("_room")).cast("int")})


def batch_name() -> Column:
    return F.format_string("%d-%d-%d", "padded_length", "_chunk", "_batch").alias("batch_id")


def pack_batches(docs: DataFrame, id_col: str = "doc_id", tokens: Column | None = None, budget: int = 65_536,
                 buckets: int = 16, chunk_rows: int = 65_536, seed: int = 7) -> DataFrame:
    """``id_col``, ``n_tokens``, ``padded_length``, ``batch_id`` and ``slot`` for every row of ``docs``.

    A batch holds rows of one bucket, ``slot`` 0 upwards, and ``rows * padded_length`` is at most ``budget``; a
    text longer than the budget is a batch of its own. ``padded_length`` is the length of the bucket's longest text. Large
    buckets are dealt into chunks of at most about ``chunk_rows`` rows and ``CHUNK_BATCHES`` batches by a seeded hash, so that
    no task numbers a whole bucket; only the last batch of a chunk is not full. Empty and null texts have length 0 and share
    the smallest bucket. Repeated ids stay separate rows, dealt apart from each other.
    """
    size = word_tokens() if tokens is None else tokens
    sized = save(docs.select(id_col, size.cast("long").alias("n_tokens"), F.monotonically_increasing_id().alias("_at")), "lengths")
    return place_in_batches(sized, id_col, budget, buckets, chunk_rows, seed).select(id_col, "n_tokens", "padded_length", batch_name(), "slot")


def id_type(tokenizer: str) -> np.dtype:
    """Little-endian unsigned integers, as short as the ids of ``tokenizer`` allow."""
    known = json.loads(tokenizer)
    most = max([*known["model"]["vocab"].values(), *(x["id"] for x in known.get("added_tokens") or [])], default=0)
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``ids`` and ``n_tokens`` for every row of ``docs``: the token ids of the whole text (null: none) as bytes of :func:`id_type`."""
    kind = id_type(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                some = batch.slice(at, 400)
                found = encoder.encode([x or "" for x in some.column("text").to_pylist()])
                ids = pa.array([x.astype(kind).tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column("id"), ids, pa.array(map(len, found), pa.int64())], names=["id", "ids", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, rows.select("id").schema.add("ids", BinaryType()).add("n_tokens", LongType()))


def fill_batch(rows: pa.RecordBatch, kind: np.dtype, pad_id: int) -> pa.RecordBatch:
    """One padded batch from its ``rows`` in the order of their slots."""
    width, used = rows.column("padded_length")[0].as_py(), rows.column("n_tokens").to_numpy()
    mask = np.arange(width) < used[:, None]
    ids = np.full(mask.shape, pad_id, np.int32)
    ids[mask] = np.frombuffer(b"".join(rows.column("ids").to_pylist()), kind)
    ends = pa.array(np.arange(len(used) + 1) * width, pa.int32())
    one = pa.array([0, len(used)], pa.int32())
    lists = [rows.column("id"), *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (ids, mask))]
    return pa.RecordBatch.from_arrays([*(rows.column(c).slice(0, 1) for c in PLACE), *(pa.ListArray.from_arrays(one, x) for x in lists)],
                                      names=[*PLACE, "docs", "ids", "mask"])


def padded_batches(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", budget: int = 65_536,
                   buckets: int = 16, pad_id: int = 0, seed: int = 7) -> DataFrame:
    """The batches of all texts, ready for training: one row for each, with its rows in the order of their slots.

    ``docs`` holds the ids of the rows, ``ids`` their token ids, each filled up to ``padded_length`` with ``pad_id``, and
    ``mask`` is true for the tokens of the text. The rules of :func:`pack_batches` hold, with lengths in tokens of the byte-level
    ``tokenizer`` (the JSON text of its file). The token ids are shuffled once, as bytes, and padded only where their batch is
    filled. Columns other than ``id_col`` and ``text`` are not used.

    A row takes about five bytes for each token of the budget. Spark reads 4096 rows of a Parquet file at a time, so set
    ``spark.sql.parquet.columnarReaderBatchSize`` to 64 or so before reading written batches.
    """
    kind = id_type(tokenizer)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of a batch that may go on in the next part
        for part in parts:
            if not part.num_rows:
                continue
            place = np.stack([part.column(c).to_numpy() for c in PLACE])
            starts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), part.num_rows]
            if held and any(held[0].column(c)[0] != part.column(c)[0] for c in PLACE):
                yield fill_batch(pa.concat_batches(held), kind, pad_id)
                held = []
            for start, end in pairwise(starts):
                held.append(part.slice(start, end - start))
                if end < part.num_rows:
                    yield fill_batch(pa.concat_batches(held), kind, pad_id)
                    held = []
        if held:
            yield fill_batch(pa.concat_batches(held), kind, pad_id)

    encoded = save(encode_texts(docs, tokenizer, id_col, text).select("*", F.monotonically_increasing_id().alias("_at")), "encoded")
    placed = place_in_batches(encoded, "id", budget, buckets, 65_536, seed)
    ordered = placed.sortWithinPartitions("padded_length", "_chunk", "_key", "_at")  # as the rows were numbered, so Spark sorts once
    rows = ordered.select(*PLACE, "n_tokens", "id", "ids")
    lists = StructType().add("docs", ArrayType(rows.schema["id"].dataType)).add("ids", ArrayType(ArrayType(IntegerType()))).add("mask", ArrayType(ArrayType(BooleanType())))
    filled = rows.mapInArrow(run, StructType([*rows.select(*PLACE).schema, *lists]))
    return filled.select(batch_name(), "padded_length", "docs", "ids", "mask")


def batch_rows(batches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``n_tokens``, ``padded_length``, ``batch_id``, ``slot`` and ``ids`` without padding of every row in padded batches."""
    rows = batches.select("batch_id", "padded_length", F.posexplode(F.arrays_zip("docs", "ids", "mask")).alias("slot", "row"))
    free = F.array_position("row.mask", False)
    used = F.when(free > 0, free - 1).otherwise(F.size("row.mask")).cast("int")
    return rows.select(F.col("row.docs").alias(id_col), used.cast("long").alias("n_tokens"), "padded_length", "batch_id", "slot",
                       F.slice("row.ids", F.lit(1), used).alias("ids"))
