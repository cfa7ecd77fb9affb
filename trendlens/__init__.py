"""trendlens: trend analytics on short social-media posts, built on Spark.

The library turns a raw JSON feed into a validated posts table, counts and
ranks words, hashtags, emoji and places, breaks activity down by time of day,
and keeps running leaderboards with Structured Streaming.  Every job is a
declarative DataFrame plan, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial (map-side) aggregation before each shuffle.

Layout:

* ``trendlens.sources``   -- table and stream readers, result sinks
* ``trendlens.functions`` -- column expressions (tokenizers, JSON typing, ...)
* ``trendlens.operators`` -- DataFrame -> DataFrame transforms and aggregates
* ``trendlens.plans``     -- runnable batch jobs over a folder of tables
* ``trendlens.streaming`` -- Structured Streaming jobs
"""

__version__ = "0.1.0"
