"""Archive jobs over ``upload_archives``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import source_tag, work_dir
from telemetra.sources.archives import expand_archives, pack_archives
from telemetra.sources.tables import read_table


def expand_archives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rejects = work_dir(spark, "archives", source_tag(source_dir), "rejects")
    return expand_archives(read_table(spark, source_dir, "upload_archives"), rejects)


def pack_archives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack_archives(expand_archives(read_table(spark, source_dir, "upload_archives")))
