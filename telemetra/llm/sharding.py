"""A full shuffle of a corpus into shards, in two passes that each fit in memory.

The first pass scatters records by seeded hashes: a consistent hash of the id picks the shard, another hash one of the
shard's memory-sized buckets. The second pass shuffles each bucket (Fisher-Yates) and writes it. The order
inside a shard is its buckets one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import end_marked_bytes, new_folder


def shard_of(id_col: str, shards: int, seed: int) -> Column:
    """Shard 0 to ``shards - 1`` of an id. With one more shard, an id keeps its shard or moves to the new one.

    Shard ``k`` takes each id with the chance ``1 / (k + 1)`` from those before it, so all are equally likely.
    """
    taken = [F.when(F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col(id_col)), F.lit(k + 1)) == 0, k) for k in range(1, shards)]
    return F.coalesce(*reversed(taken), F.lit(0)).cast("int")


def shard_records(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shards: int = 16, seed: int = 7,
                  bucket_bytes: int = 8 << 20, folder: str | None = None) -> DataFrame:
    """Write all rows of ``docs`` to ``folder`` as Parquet, a folder for each ``shard``, and return them with ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps inside a shard. The id and the number of shards alone decide the shard, so rows with a
    null id share one. Buckets hold about ``bucket_bytes`` of text; rows of one id and text can't be dealt apart.
    Input columns named ``shard`` or ``slot`` are replaced. Without a ``folder``, a new one in the shared work folder is used.
    """
    base = docs.drop("shard", "slot")
    total = base.agg(F.sum(end_marked_bytes(text))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(id_col), F.crc32(F.col(text).cast("binary"))), F.lit(buckets))
    scattered = base.select(shard_of(id_col, shards, seed).alias("shard"), bucket.alias("_bucket"), F.struct(*base.columns).alias("_row"))

    sizes = base.select(shard_of(id_col, shards, seed).alias("of_shard"), bucket.alias("of_bucket")).groupBy("of_shard", "of_bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("of_shard").orderBy("of_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of_shard", "of_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    shuffled = scattered.groupBy("shard", "_bucket").agg(F.shuffle(F.collect_list("_row"), seed).alias("_rows"))
    placed = shuffled.join(starts, (F.col("shard") == F.col("of_shard")) & (F.col("_bucket") == F.col("of_bucket")))
    rows = placed.select("shard", "first", F.posexplode("_rows").alias("_at", "_row")).select(
        "_row.*", (F.col("first") + F.col("_at")).cast("long").alias("slot"), "shard")
    path = folder or new_folder(docs.sparkSession, "shards")
    rows.write.partitionBy("shard").parquet(path)
    schema = base.select("*", F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema
    return docs.sparkSession.read.schema(schema).parquet(path)
