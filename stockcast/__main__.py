"""Run one job over a data folder and print or save its result.

    python -m stockcast list
    python -m stockcast run inventory_plan /data/retail [--out /shared/out/plan] [--show 20]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockcast.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"stockcast-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
