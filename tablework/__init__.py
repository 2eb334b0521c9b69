"""tablework: reading, loading and analysing warehouse-style tables with plain Spark.

The library is a set of DataFrame functions grouped by what they do:

* ``sources``   -- reads: catalog tables, views, SQL results, external files,
  partition ranges, balanced and columnar-batch reads, table statistics.
* ``sinks``     -- loads: save modes, staged and direct loads, atomic replacement,
  time partitions, clustering, retention, schema evolution, reconciliation.
* ``functions`` -- column-level conformance: warehouse types, decimals, big
  decimals as text, date-times, times of day, geography, ML vectors and matrices.
* ``operators`` -- counting, filtering, aggregation, joins, top-k and merges.
* ``streaming`` -- Structured Streaming loads built on the batch sinks.
* ``ml``        -- hold-out splits, a text classifier and label enrichment.
* ``plans``     -- the ready-made jobs; each takes ``(spark, tables_dir)`` and
  returns a DataFrame.
"""

__version__ = "0.1.0"
