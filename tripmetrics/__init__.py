"""tripmetrics: city-trip analytics on Spark.

Loads monthly trip files into partitioned tables, cleans and deduplicates them
into a star schema, builds revenue, growth and exact percentile marts, runs the
declared data-quality tests, and aggregates JSON trip and test-event streams in
tumbling and session windows.

Sub-packages:

* ``sources``   – table schemas, landed-table readers, file scans and sinks.
* ``functions`` – column expressions (casts, decoders, keys, JSON codecs).
* ``operators`` – reusable relational building blocks (dedup, dimension
  joins, percentiles, sessionization, ordered running maxima, checks).
* ``plans``     – the named batch jobs: staging, facts, marts, reports,
  data tests, lake maintenance and message backfills.
* ``streaming`` – Structured Streaming jobs and their sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
