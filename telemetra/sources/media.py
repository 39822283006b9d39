"""The media object store: listing, document scan and metadata resolution.

The store is read the way a binary-file scan returns it: ``(path,
modificationTime, length, content)``. Documents are decoded and validated
JVM-side; unreadable files are skipped without failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.jsontext import allow_repeated_keys, is_json, json_map, only_parsed
from telemetra.functions.timefmt import parse_iso_utc

PATH_PATTERN = r"^s3a://([^/]+)/(.*)$"
RAW_BUCKET = "raw-media"
FEATURE_BUCKET = "feature-store"


def scan_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List and read a folder tree as ``binaryFile`` rows (the on-cluster form of the store)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def with_bucket_and_key(objects: DataFrame) -> DataFrame:
    """Split ``s3a://{bucket}/{key}`` paths into bucket and object key."""
    return objects.withColumn("bucket", F.regexp_extract("path", PATH_PATTERN, 1)).withColumn(
        "object_key", F.regexp_extract("path", PATH_PATTERN, 2)
    )


def scan_media_documents(objects: DataFrame) -> DataFrame:
    """Every readable ``*.json`` object holding one JSON object, with its addressing.

    ``kind`` is the top folder for ``images/`` and ``audio/`` keys (else ``'other'``);
    ``vehicle_id`` is the second key segment for those kinds, else the document's
    own ``vehicle_id``; ``doc_ts`` is the document's ``timestamp`` parsed as ISO-8601.
    """
    text = F.col("content").cast("string")
    docs = (
        with_bucket_and_key(allow_repeated_keys(objects).where(F.col("path").endswith(".json")))
        .where(F.coalesce(F.expr("is_valid_utf8(cast(content as string))"), F.lit(False)))
        .select("path", "bucket", "object_key", "modificationTime", text.alias("document"))
        .select("*", only_parsed(json_map(F.when(is_json(F.col("document")), F.col("document"))), lambda m: m.isNotNull()).alias("_m"))
    )
    top = F.split(F.col("object_key"), "/")
    kind = (
        F.when(F.col("object_key").startswith("images/"), F.lit("images"))
        .when(F.col("object_key").startswith("audio/"), F.lit("audio"))
        .otherwise(F.lit("other"))
    )
    doc_vehicle = F.col("_m")["vehicle_id"]
    return docs.select(
        "path", "bucket", "object_key", kind.alias("kind"),
        F.when(kind.isin("images", "audio"), F.element_at(top, 2)).otherwise(doc_vehicle).alias("vehicle_id"),
        parse_iso_utc(F.col("_m")["timestamp"]).alias("doc_ts"),
        "document",
        "modificationTime",
    )


def media_object_counts(objects: DataFrame) -> DataFrame:
    """Count image and audio objects of the raw bucket, any extension or readability."""
    o = with_bucket_and_key(objects.select("path")).where(F.col("bucket") == RAW_BUCKET)
    return o.agg(
        F.count_if(F.col("object_key").startswith("images/")).alias("image_objects"),
        F.count_if(F.col("object_key").startswith("audio/")).alias("audio_objects"),
    )


def metadata_candidates(uri_key: F.Column) -> F.Column:
    """The six places a media object's metadata may live, in lookup order."""
    fname = F.element_at(F.split(uri_key, "/"), -1)
    return F.array(
        F.concat(F.lit(f"s3a://{RAW_BUCKET}/"), uri_key),
        F.concat(F.lit(f"s3a://{FEATURE_BUCKET}/"), uri_key),
        F.concat(F.lit(f"s3a://{FEATURE_BUCKET}/media_metadata/"), fname),
        F.concat(F.lit(f"s3a://{FEATURE_BUCKET}/"), fname),
        F.concat(F.lit(f"s3a://{RAW_BUCKET}/metadata/"), fname),
        F.concat(F.lit(f"s3a://{RAW_BUCKET}/"), fname),
    )


def resolve_metadata(objects: DataFrame, documents: DataFrame) -> DataFrame:
    """For each raw image or audio object, the first non-empty readable candidate document.

    Candidates are exploded with their rank and equi-joined to the document scan
    on path (a hash join; no per-object lookups), then reduced with ``min_by``.
    """
    uris = with_bucket_and_key(objects.select("path")).where(
        (F.col("bucket") == RAW_BUCKET)
        & (F.col("object_key").startswith("images/") | F.col("object_key").startswith("audio/"))
    )
    cands = uris.select(
        F.col("path").alias("uri"), F.posexplode(metadata_candidates(F.col("object_key"))).alias("pos0", "cand")
    )
    counting = documents.where(F.size(json_map(F.col("document"))) > 0).select(F.col("path").alias("cand"))
    hits = cands.join(counting, "cand", "inner").groupBy("uri").agg(
        F.min_by(F.struct((F.col("pos0") + 1).alias("position"), F.col("cand").alias("resolved_path")), F.col("pos0")).alias("h")
    )
    return uris.select(F.col("path").alias("uri")).join(hits, "uri", "left").select(
        "uri", F.col("h.position").cast("int").alias("position"), F.col("h.resolved_path").alias("resolved_path")
    )
