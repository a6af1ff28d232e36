"""tidewater: retail, stream, text and model analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``    readers and writers: Parquet tables, CSV exports, stored web pages, JSON responses
- ``functions``  Column-level helpers: dates, text patterns, hashed keys, rounding
- ``operators``  reusable DataFrame operators: joins, aggregates, windows, top-k, similarity
- ``warehouse``  the incremental star-schema sales warehouse and its data tests
- ``streaming``  Structured Streaming jobs: action enrichment, running counts, windowed alerts
- ``ml``         feature preparation, models, metrics, feature selection, clustering
- ``plans``      ready-made jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame
"""

__all__ = ["session"]
