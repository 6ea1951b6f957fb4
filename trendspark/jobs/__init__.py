"""Ready-to-run jobs, one per named query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that write
tables put them in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return the written table.
"""
