"""Complete jobs over the input tables.

Each job is a function ``job(spark, folder, **params) -> DataFrame`` that reads the tables it
needs from ``folder`` (one Parquet file per table) and returns its result lazily. The
DataFrame-level steps are exposed separately so that the streaming jobs can run them on
each micro-batch.
"""
