"""adpulse: ad-view event analytics on Apache Spark.

The package turns raw ad-view events (JSON payloads from a message broker or
landed JSON-lines files) into per-campaign reports: permissive decoding,
first-arrival deduplication, event-time windows with watermarks, a broadcast
join to the campaign dimension, and partitioned Parquet output.  Every
operator is a DataFrame-to-DataFrame function that works on tables and, where
it makes sense, on Structured Streaming DataFrames too.

Layout:

* ``functions``  column expressions (payload decoding, time buckets, rounding)
* ``sources``    readers for broker records, landed files, the campaign table
* ``operators``  reusable DataFrame steps (dedup, window metrics, joins, sketches)
* ``sinks``      partitioned Parquet, compaction, backfill, broker publishing
* ``streaming``  the continuous report and the ingest streams
* ``plans``      complete jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
