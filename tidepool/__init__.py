"""tidepool: Spark jobs for record streams, binary signal captures, JSON feeds and text.

The package is a set of functions from DataFrame to DataFrame (and Column to Column)
that run the same way on a laptop and on a large cluster:

* ``functions``  - Column expressions (tokenizers, JSON typing, checksums, snapshot math).
* ``sources``    - readers for the landed tables and streams, with schema enforcement.
* ``operators``  - the data work: framing and verifying snapshot transfers, capture
  cutting, feed ingestion, log reports, text counts and collection analytics.
* ``sinks``      - idempotent writers (partitioned record folders, payload files, exports).
* ``streaming``  - Structured Streaming forms of the same jobs.
* ``plans``      - ready-made jobs of ``(spark, base_dir) -> DataFrame`` over a folder of
  Parquet tables.
"""

__version__ = "0.1.0"
