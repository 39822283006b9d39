"""Tables between the steps of an operator, kept in the cluster's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import work_dir

#: Rows whose id is null share this id inside graphs; no real table uses it.
NO_ID = -(1 << 63)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared work folder that no other run uses."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


#: Folders of each open :func:`temporary` block, the innermost last.
_made: list[list[str]] = []


def save(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage: lost executors only cost the tasks that ran on them, and joins that
    follow know the true size of the table. ``keep``: the table outlives the :func:`temporary` block around it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    for folders in _made[-2:-1] if keep else _made[-1:]:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Tables saved inside the block are removed when it ends, but for those to ``keep``."""
    _made.append([])
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        for path in _made.pop():
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


FILTER_BITS = 26


def maybe_in(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false where ``key`` is surely not in the column ``key`` of ``members``.

    The members set bits in a table of fixed size, which is broadcast: at most 2 ** 20 rows of 64 bits. The more
    members, the more rows may be in by chance, so an exact join must follow for those.
    """
    slot = F.shiftrightunsigned(F.xxhash64(F.lit(11), key), 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    table = save(members.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_at")).agg(F.bit_or(bit).alias("_bits")), "members")
    found = rows.withColumn("_slot", slot).join(F.broadcast(table), F.shiftright("_slot", 6) == F.col("_at"), "left")
    return found.select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias("maybe"))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def end_marked_bytes(text: str = "text"):
    """UTF-8 bytes of a text plus one for its end mark (a null text counts 1)."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
