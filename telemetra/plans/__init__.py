"""End-to-end jobs. Each ``*_job`` function takes ``(spark, source_dir)`` where
``source_dir`` holds the raw tables as ``{name}.parquet``, and returns a DataFrame."""
