"""A training corpus from raw documents: quality rules, near-duplicates, secrets, source mix and batches.

Each stage is a function of (spark, docs, source folder) and returns a DataFrame. :func:`run` writes the
result of each stage to the shared work folder and hands it to the next one; only the last result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.mixing import mix_sources
from telemetra.llm.near_text import near_duplicates
from telemetra.llm.packing import pack_batches
from telemetra.llm.quality import fit_cutoffs, judge_quality, text_signals
from telemetra.llm.secrets import mask_secrets
from telemetra.llm.tables import maybe_in, read, save, temporary


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the cutoffs come from all documents of their language and source."""
    cutoffs = save(fit_cutoffs(text_signals(docs.select("lang", "source", "text"))), "cutoffs")
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("lang", "source", "text")}
    judged = judge_quality(text_signals(docs.withColumnsRenamed(own), with_text=True), cutoffs)
    return judged.where("kept").select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id; rows count by themselves, as ids may repeat."""
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"), F.count(F.lit(1)).alias("n"))
    several = first.where("n > 1").select("component_id", "first._row")
    gone = save(groups.select("_row", "component_id").join(several.withColumnRenamed("_row", "stays"), "component_id").where("_row != stays").select("_row"), "gone")
    sifted = maybe_in(rows, "_row", gone)
    return sifted.where(~F.col("maybe")).unionByName(sifted.where("maybe").join(gone, "_row", "left_anti")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by their kind."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to one and a half times on average."""
    return mix_sources(docs, max_repetition=1.5).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The batch and slot of each document."""
    return pack_batches(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    *early, (last, finish) = STAGES
    with temporary(spark):
        for name, stage in early:
            with temporary(spark):
                docs = save(stage(spark, docs, source_dir), name.replace(" ", "-"), keep=True)
        return save(finish(spark, docs, source_dir), last.replace(" ", "-"), keep=True)
