"""Command line: run the batch report or one named query over a dataset.

    python -m crashlens report --data DIR --out DIR [--format csv] [--input-format parquet]
    python -m crashlens report --config FILE
    python -m crashlens query NAME --data DIR --out DIR

On a cluster, submit this file with the package on the Python path, e.g.
``spark-submit --py-files crashlens.zip crashlens/__main__.py report ...``.

``report`` writes the ten analyses to ``OUT/1`` .. ``OUT/10``, or as a
configuration file says, and then prints their headline answers; ``query``
writes one query's result to ``OUT`` as Parquet. ``--data`` is a folder of
``<table>.parquet`` (or ``<table>.csv`` with ``--input-format csv``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.catalog import QUERIES
from crashlens.config import apply_recommended
from crashlens.plans.report import OUTPUT_KEYS, report_from_config, run_report
from crashlens.sources.tables import dataset_paths


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the ten report analyses")
    rep.add_argument("--config", help="YAML file with input paths, output folders and format")
    rep.add_argument("--data")
    rep.add_argument("--out")
    rep.add_argument("--format", default="csv")
    rep.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    one = sub.add_parser("query", help="run one named query")
    one.add_argument("name", choices=sorted(QUERIES))
    one.add_argument("--data", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "report" and not args.config and not (args.data and args.out):
        parser.error("report needs --config, or --data and --out")

    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    apply_recommended(spark)
    if args.command == "report" and args.config:
        report_from_config(spark, args.config).orderBy("analysis", "position").show(1000, truncate=False)
    elif args.command == "report":
        outputs = {k: f"{args.out.rstrip('/')}/{k}" for k in OUTPUT_KEYS}
        paths = dataset_paths(args.data, args.input_format)
        run_report(spark, paths, outputs, args.format, args.input_format).show()
    else:
        QUERIES[args.name](spark, args.data).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
