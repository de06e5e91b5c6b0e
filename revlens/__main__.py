"""Command line: run a job or a single query over a folder of raw tables.

    python -m revlens report-job TABLES_DIR OUT_DIR [--as-of 2024-07-01] [--overwrite] [--format json]
    python -m revlens eda-job TABLES_DIR OUT_DIR [--as-of 2024-07-01]
    python -m revlens sentiment-job TABLES_DIR MODEL_DIR
    python -m revlens recommender-job TABLES_DIR MODEL_DIR
    python -m revlens query NAME TABLES_DIR [--out OUT_DIR]

Without ``--master`` the session comes from the environment (``spark-submit``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from revlens.session import build_session

QUERY_MODULES = ("reports", "insights", "stats", "sentiment", "ratings", "jobs", "streams", "members")


def find_query(name: str):
    """The query function ``name`` from the plan modules."""
    import importlib

    for module in QUERY_MODULES:
        fn = getattr(importlib.import_module(f"revlens.plans.{module}"), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("report-job", "eda-job"):
        p = sub.add_parser(cmd)
        p.add_argument("tables_dir")
        p.add_argument("out_dir")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
        p.add_argument("--overwrite", action="store_true")
        p.add_argument("--format", choices=("parquet", "json"), default="parquet")
    for cmd in ("sentiment-job", "recommender-job"):
        p = sub.add_parser(cmd)
        p.add_argument("tables_dir")
        p.add_argument("model_dir")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("tables_dir")
    p.add_argument("--out", default=None, help="write the result as Parquet instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from revlens.plans import jobs, ratings, sentiment

    if args.command == "report-job":
        kw = {"as_of": args.as_of} if args.as_of else {}
        result = jobs.review_report_job(spark, args.tables_dir, args.out_dir, overwrite=args.overwrite,
                                        fmt=args.format, **kw)
    elif args.command == "eda-job":
        kw = {"as_of": args.as_of} if args.as_of else {}
        result = jobs.review_eda_job(spark, args.tables_dir, args.out_dir, fmt=args.format, **kw)
    elif args.command == "sentiment-job":
        result = sentiment.sentiment_classifier_job(spark, args.tables_dir, args.model_dir)
    elif args.command == "recommender-job":
        result = ratings.rating_recommender_job(spark, args.tables_dir, args.model_dir)
    else:
        result = find_query(args.name)(spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
