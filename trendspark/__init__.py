"""trendspark: keyword-trend analytics on Apache Spark.

Counts keywords in trailing time windows, takes periodic snapshots of those
counts, ranks the top K, detects bursts between two periods, labels each
keyword's lifecycle stage, scores keywords on weighted accessibility factors
and measures detection quality over threshold grids, in batch and in
Structured Streaming.  Every operator is a DataFrame -> DataFrame function
built from Spark's own DataFrame API so that Catalyst plans it.

Layout:
    sources/    typed readers and cleaning jobs for the raw tables
    functions/  Column expressions (scores, labels, slugs, parsing)
    operators/  DataFrame operators (windows, positions, snapshots, bursts ...)
    plans/      composite reports built from the operators
    streaming/  Structured Streaming jobs
    jobs        one ready-to-run job per named query, (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
