"""Reading the raw Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.sources.store import is_folder


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All jobs treat times as UTC instants: naive ISO text, literal bounds, event
    dates and ``yyyy/MM/dd`` object keys are all read or rendered in UTC, which
    Spark does in the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``, in ``min_partitions`` partitions if given (else as the scan splits it).

    Columns are pruned and filters pushed into the scan by Catalyst, so callers
    simply select what they need. The session time zone is pinned to UTC.
    """
    use_utc(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(min_partitions) if min_partitions else df


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream from its earliest file.

    A table stored as a folder is streamed from that folder. A file stream needs a
    directory, so a table of single files ``{name}*.parquet`` is picked from ``base_dir`` by name.
    """
    use_utc(spark)
    table = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a topic (or a topic pattern) from its earliest offset.

    Returns the file-stream shape used throughout: ``topic, partition, offset,
    key, value, timestamp`` with key and value as UTF-8 text. Needs the Kafka
    connector on the cluster's classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topic)
    raw = reader.option("startingOffsets", starting_offsets).load()
    return raw.selectExpr("topic", "partition", "offset", "CAST(key AS STRING) AS key",
                          "CAST(value AS STRING) AS value", "timestamp")


def kafka_sink(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint_path: str):
    """Start writing a streaming frame of ``key``/``value`` text to a topic (returns the query)."""
    return (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").writeStream
            .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint_path).start())
