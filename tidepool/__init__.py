"""tidepool: batch and streaming feed analytics on Spark.

The package turns raw delivered text feeds (sign-ups, course records, specialty
lists, typed words, measures, number lines, JSON posts, stock quotes, graph
lines and play counts) into clean tables and analytics with the DataFrame API.

Layout:

* ``functions`` - column expressions shared by every parser (trimming,
  number grammars, epoch conversion).
* ``sources`` - readers and writers: explicit-schema feed scans, text/CSV
  sources and sinks, the headed report writer and merge-on-read upsert tables.
* ``operators`` - reusable DataFrame operators: record parsing and routing,
  running aggregates over a distributed prefix scan, time and count windows,
  watermarks, windowed joins, marker-flushed state, bounded iteration, graph
  and recommendation steps.
* ``plans`` - the jobs over each feed, one function per job taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming forms of the jobs with checkpointed
  state and exactly-once sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
