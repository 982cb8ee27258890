"""Run one query from the command line and show or write its result.

    python -m loanlake loanlake.plans.profiling:cohort_signals /data/loans
    python -m loanlake loanlake.plans.quality:late_arrival_report /data/loans --output /data/out/late

The query is named as module:function; the function takes (spark, tables_dir).
"""

from __future__ import annotations

import argparse
import importlib

from loanlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="module:function taking (spark, tables_dir)")
    parser.add_argument("tables_dir", help="folder of Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.query.partition(":")
    query = getattr(importlib.import_module(module_name), function_name)
    spark = build_session()
    result = query(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
