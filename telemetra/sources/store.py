"""Versioned tables on a Hadoop-compatible file system.

* :func:`merge_partitions` - replace rows by key inside the touched partitions of
  a partitioned Parquet table (dynamic partition overwrite after a reliable
  checkpoint, so the table is never read and overwritten by the same plan).
* :class:`VersionedSnapshot` - write a new snapshot version, then advance a
  small state record (pointer and high-water mark) only after success.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import ensure_checkpoint_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def in_partitions(table: DataFrame, rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """The part of ``table`` in the partitions that occur in ``rows``.

    The touched partition values (few by nature) become literals, so the scan reads only their folders.
    """
    touched = rows.select(*partition_cols).distinct().collect()
    matches = [reduce(and_, (F.col(c).eqNullSafe(F.lit(r[c])) for c in partition_cols)) for r in touched]
    return table.where(reduce(or_, matches, F.lit(False)))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table.

    A plain write leaves ``_SUCCESS``; a dynamic partition overwrite does not, so
    partition folders (``col=value``) and data files also count.
    """
    for name in list_children(spark, path):
        if name == "_SUCCESS" or ("=" in name and not name.startswith((".", "_"))) or name.startswith("part-"):
            return True
    return False


def merge_partitions(spark: SparkSession, new_rows: DataFrame, table_path: str, keys: list[str],
                     partition_col: str, materialized: bool = False) -> DataFrame:
    """Merge ``new_rows`` into a partitioned table; rows with the same key are replaced.

    Only the partitions present in ``new_rows`` are rewritten; others stay as they
    are. Returns the checkpointed new rows (what was written), so callers can
    report on them without recomputing the inputs; pass ``materialized`` when
    ``new_rows`` is already checkpointed.
    """
    ensure_checkpoint_dir(spark)
    written = new_rows if materialized else new_rows.checkpoint(eager=True)
    if table_exists(spark, table_path):
        existing = spark.read.parquet(table_path)
        keep = in_partitions(existing, written, [partition_col]).join(written.select(*keys), keys, "left_anti")
        merged = keep.unionByName(written.select(*existing.columns)).hint("rebalance", partition_col).checkpoint(eager=True)
    else:
        merged = written.hint("rebalance", partition_col)
    replace_partitions(spark, merged, table_path, partition_col)
    return written


def replace_partitions(spark: SparkSession, rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to, and list the new files beside the table.

    The list (``{table_path}.files``) has a row for each file with the number of its rows, so that the loss of a file
    can be noticed and measured.
    """
    def write(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)

    touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
    write(rows, table_path)
    stored = spark.read.parquet(table_path).where(F.col(partition_col).isin(touched))
    write(stored.groupBy(partition_col, _file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows")).coalesce(1), f"{table_path}.files")


def _file_name():
    """The file that a row was read from: its name and partition folder, as files of several partitions may share a name."""
    return F.substring_index(F.input_file_name(), "/", -2)


def damaged_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The listed files of a table that can't be read completely: partition value, ``file`` and ``rows`` (that it held).

    Every value is read, and the checksums of its pages are compared.
    """
    listed = spark.read.parquet(f"{table_path}.files")
    schema = spark.read.parquet(f"{table_path}.files").drop("file", "rows").schema
    table = (spark.read.option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
             .option("parquet.page.verify-checksum.enabled", "true").parquet(table_path))
    values = [c for c in table.columns if c not in schema.names]
    read = table.select(_file_name().alias("file"), F.xxhash64(*values).alias("_h")).groupBy("file").agg(F.count("_h").alias("_read"), F.bit_xor("_h"))
    return listed.join(read.select("file", "_read"), "file", "left").where("_read is null or _read != rows").select(*schema.names, "file", "rows")


class VersionedSnapshot:
    """A snapshot table kept as numbered versions plus a state record per version.

    Layout: ``{root}/data/v={n}`` holds version ``n``; ``{root}/state/v={n}`` holds
    its state (``{"version": n, "mark": ..., ...}``). A version is current only once
    its state is written, so a failed run leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_state(self) -> dict | None:
        names = [n for n in list_children(self.spark, f"{self.root}/state") if n.startswith("v=")]
        for version in sorted((int(n[2:]) for n in names), reverse=True):
            path = f"{self.root}/state/v={version}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return json.loads(self.spark.read.schema("state string").json(path).first()["state"])
        return None

    def marks(self) -> list[tuple[int, str]]:
        """Every finished version with its high-water mark, oldest first."""
        names = [n for n in list_children(self.spark, f"{self.root}/state") if n.startswith("v=")]
        done = [f"{self.root}/state/{n}" for n in names if path_exists(self.spark, f"{self.root}/state/{n}/_SUCCESS")]
        states = [json.loads(r["state"]) for r in self.spark.read.schema("state string").json(done).collect()] if done else []
        return sorted((s["version"], s["mark"]) for s in states)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/data/v={version}")

    def commit(self, snapshot: DataFrame, state: dict, partition_cols: tuple[str, ...] = ()) -> int:
        """Write ``snapshot`` as the next version, then its state (the pointer switch)."""
        current = self.current_state()
        version = (current["version"] + 1) if current else 1
        snapshot.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{self.root}/data/v={version}")
        payload = dict(state, version=version)
        self.spark.createDataFrame([(json.dumps(payload),)], "state string").coalesce(1).write.mode(
            "overwrite"
        ).json(f"{self.root}/state/v={version}")
        return version
