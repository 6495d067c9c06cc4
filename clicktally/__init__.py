"""Click-stream analytics on Spark.

Turns raw web access logs of an online-course site, from landed files or
message topics, into typed click tables, and keeps running daily click
counters per course page and per referring site, with bulk lookups and cell
overwrites against the stored counter tables.  The same DataFrame operators
serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
