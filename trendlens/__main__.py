"""Command line: run a query or a job with spark-submit or plain python.

    python -m trendlens list
    python -m trendlens run QUERY --data DIR [--show N] [--out PATH] [--format parquet]
    python -m trendlens report --posts PATH --store DIR
    python -m trendlens ingest --feed PATH --posts PATH --quarantine PATH
    python -m trendlens backfill --posts PATH --out PATH

``DIR`` holds ``posts.parquet``, ``feed_events.parquet`` and ``feed_lines.parquet``.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from
spark-submit or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trendlens.plans import feed, lines, posts, streams

_QUERY_MODULES = (posts, feed, lines, streams)


def query_names() -> list[str]:
    """Names of the runnable queries: public functions taking (spark, data_dir)."""
    names = []
    for module in _QUERY_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name not in ("posts", "feed_events", "feed_lines"):
                names.append(name)
    return sorted(names)


def _query(name: str):
    for module in _QUERY_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in query_names():
            return fn
    raise SystemExit(f"unknown query {name!r}; see 'python -m trendlens list'")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("--data", required=True)
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet")
    rep = sub.add_parser("report", help="build and store the batch trend report")
    rep.add_argument("--posts", required=True)
    rep.add_argument("--store", required=True)
    ing = sub.add_parser("ingest", help="validate and append raw feed lines")
    ing.add_argument("--feed", required=True)
    ing.add_argument("--posts", required=True)
    ing.add_argument("--quarantine", required=True)
    bf = sub.add_parser("backfill", help="normalize stored hashtags into a new table")
    bf.add_argument("--posts", required=True)
    bf.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"trendlens-{args.command}").getOrCreate()
    try:
        if args.command == "run":
            df = _query(args.query)(spark, args.data)
            if args.out:
                df.write.format(args.format).mode("errorifexists").save(args.out)
            else:
                df.show(args.show, truncate=False)
        elif args.command == "report":
            from trendlens.plans.report import build_trend_report
            from trendlens.sources.tables import read_posts

            build_trend_report(read_posts(spark, args.posts), args.store).show(truncate=False)
        elif args.command == "ingest":
            from trendlens.plans.ingest import ingest_feed
            from trendlens.sources.tables import read_lines

            outcomes = ingest_feed(read_lines(spark, args.feed), args.posts, args.quarantine)
            for reason, lines in sorted(outcomes.items(), key=lambda kv: (kv[0] is not None, kv[0] or "")):
                print(f"{reason or 'accepted'}\t{lines}")
        elif args.command == "backfill":
            from trendlens.plans.backfill import run_backfill

            run_backfill(spark, args.posts, args.out)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
