"""Runnable jobs.

``report``, ``backfill`` and ``ingest`` are the table-level jobs.  The
``posts``, ``feed`` and ``lines`` modules expose one function per query, each
taking ``(spark, data_dir)`` where ``data_dir`` holds ``posts.parquet``,
``feed_events.parquet`` and ``feed_lines.parquet``; ``streams`` does the same
for the Structured Streaming jobs.  ``posts_sql``, ``feed_sql`` and
``lines_sql`` state in DuckDB SQL what each query returns, where that can be
stated, and ``oracles`` collects those statements by query name.
"""
