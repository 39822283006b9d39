"""Jobs over the tables of a source folder: each takes (spark, source_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.fill_in_middle import fill_in_middle, restore_texts
from telemetra.llm.leaks import find_leaks
from telemetra.llm.mixing import mix_sources
from telemetra.llm.near_text import NearText, near_duplicates
from telemetra.llm.near_vectors import near_vectors
from telemetra.llm.packing import batch_rows, padded_batches
from telemetra.llm.quality import fit_cutoffs, judge_quality, text_signals
from telemetra.llm.secrets import find_secrets
from telemetra.llm.sharding import shard_of, shard_records
from telemetra.llm.tables import end_marked_bytes, read, save
from telemetra.llm.token_files import read_token_files, write_token_files
from telemetra.llm.toxicity import fit_toxicity, score_toxicity
from telemetra.llm.url_filter import judge_urls, labelled_urls, train


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training schedule of all documents: each use of a document with its pass, block and turn."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix_epoch", "mix_block", "mix_turn")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class id of every document under links of 85 % common three-word shingles."""
    return near_duplicates(read(spark, source_dir, "documents"), how=NearText(width=3, percent=85))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text signals of every document and whether the rules of its language and source keep it."""
    signals = save(text_signals(read(spark, source_dir, "documents").select("doc_id", "lang", "source", "text")), "signals")
    judged = judge_quality(signals, save(fit_cutoffs(signals), "cutoffs"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def tokenizer_text(path: str | None) -> str:
    """The tokenizer file at ``path``; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_batches(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Length in tokens, batch and slot of every document, with a hash of its token ids, taken from the padded batches."""
    batches = padded_batches(read(spark, source_dir, "documents"), tokenizer_text(tokenizer_path))
    return batch_rows(batches).withColumn("ids_hash", F.xxhash64("ids")).drop("ids")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three general kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, source_dir, "documents"))
    general = ("assign", "access", "hex")

    def of_kinds(*kinds):
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    def line(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in general),
        F.sha2(line(of_kinds(*general)), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on two thirds of the labelled ones; the rest is ``held_out``."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to fetch each page: by the host and path rules, else by a model of unwanted host names."""
    return judge_urls(read(spark, source_dir, "pages"), train(labelled_urls(spark)))


def vector_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and class id of every embedding at a cosine of 0.95."""
    return near_vectors(read(spark, source_dir, "embeddings"))


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with size and checksum of the text as written; and its shard if there were one more."""
    written = shard_records(read(spark, source_dir, "documents"), shards=16, seed=7)
    return written.select(
        "doc_id", end_marked_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", 17, 7).alias("grown_shard"))


def token_index(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in the token files, read back from them.

    tokenizer_path: a byte-level tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return read_token_files(write_token_files(read(spark, source_dir, "documents"), tokenizer_text(tokenizer_path)))


def rearranged_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle text, with checksums of that text and of the one restored from it."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    made = restore_texts(fill_in_middle(docs))
    return made.select("doc_id", F.col("n_chars_cut").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def leaked_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a checksum of the ids of the items they come from."""
    found = find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
