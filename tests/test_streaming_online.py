import os
import tempfile

from pyspark.sql import functions as F

from telemetra.operators.online import materialize_online, wide_view_rows
from telemetra.plans import feature_store as FS
from telemetra.streaming.online import materialize_stream


def test_streamed_snapshot_equals_batch(spark, data_dir):
    views = FS.feature_views(spark, os.path.join(data_dir, "sf0.01"))
    rows = wide_view_rows(views)
    src, work = tempfile.mkdtemp(prefix="feature-rows-"), tempfile.mkdtemp(prefix="online-stream-")
    cut = "2026-04-03 00:00:00"
    rows.where(F.col("event_timestamp") < F.lit(cut).cast("timestamp")).write.mode("overwrite").parquet(f"{src}/part=0")

    def stream():
        return spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(src)

    materialize_stream(spark, stream(), f"{work}/store", f"{work}/ck")
    rows.where(F.col("event_timestamp") >= F.lit(cut).cast("timestamp")).write.mode("overwrite").parquet(f"{src}/part=1")
    got = materialize_stream(spark, stream(), f"{work}/store", f"{work}/ck")
    expected = materialize_online(spark, views, tempfile.mkdtemp(prefix="online-batch-"), "2026-04-06 00:00:00")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
