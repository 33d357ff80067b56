"""Command line for the main batch jobs.

    python -m churnlens study --input /data/churn/subscribers.parquet --seed 5043 --out /data/out/study
    python -m churnlens clean   --root /data/churn --out /data/out/clean
    python -m churnlens merge   --root /data/churn --out /data/out/current
    python -m churnlens ingest  --root /data/churn --out /data/out/exports

On a cluster, submit this file with ``spark-submit`` and the package in
``--py-files``. The session comes from the environment (``spark-submit``
settings or a local default); jobs that persist data use
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnlens.plans import changes, cleaning, exports, study


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    sub = parser.add_subparsers(dest="job", required=True)
    s = sub.add_parser("study", help="run the whole churn study on one extract")
    s.add_argument("--input", required=True)
    s.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    s.add_argument("--seed", type=int, default=5043)
    s.add_argument("--out", required=True)
    for name, text in [("clean", "write the cleaned extract"), ("merge", "merge the change feed"),
                       ("ingest", "parse the CSV export files")]:
        p = sub.add_parser(name, help=text)
        p.add_argument("--root", required=True, help="folder holding the tables")
        p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"churnlens-{args.job}").getOrCreate()
    if args.job == "study":
        result = study.run_churn_study(spark, args.input, args.seed, args.format, args.out)
        result.confusion.show()
    elif args.job == "clean":
        cleaning.write_clean_subscribers(spark, args.root, args.out)
    elif args.job == "merge":
        changes.write_merged_subscribers(spark, args.root, args.out)
    else:
        exports.write_ingested_exports(spark, args.root, args.out)


if __name__ == "__main__":
    main()
