"""Command line: run the recommender's jobs with spark-submit or python -m starling.

    python -m starling recommend --data DIR --out DIR [--run-id ID]
    python -m starling ingest --data DIR --out DIR [--run-id ID]
    python -m starling stream-reviews --source DIR --out DIR --checkpoint DIR [--continuous]

``--data`` holds reviews.parquet (or reviews.csv), prompts.parquet and answers.parquet.  A
fixed ``--run-id`` resumes a stopped run; without it every run writes new
versions of its tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starling.plans import feed, jobs, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starling")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("recommend", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--run-id", default=None)
    s = sub.add_parser("stream-reviews")
    s.add_argument("--source", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starling-{args.command}").getOrCreate()
    if args.command == "stream-reviews":
        from starling.streaming.reviews import start_review_ingest

        start_review_ingest(spark, args.source, args.out, args.checkpoint,
                            available_now=not args.continuous).awaitTermination()
        return
    run = jobs.Run(spark, args.out, args.run_id or tables.new_run_id())
    if args.command == "ingest":
        jobs.ingest_reviews(run, feed.reviews(spark, args.data))
    else:
        jobs.recommend_new_users(
            run, feed.reviews(spark, args.data), feed.prompts(spark, args.data), feed.answers(spark, args.data)
        )
    print(f"run {run.run_id} written under {run.out_dir}")


if __name__ == "__main__":
    main()
