"""Run a named query over a folder of extract tables.

    python -m classlens list
    python -m classlens selected_adoptions /data/extracts --show 20
    python -m classlens build_edition_2024 /data/extracts --checkpoint-dir hdfs:///shared/ck
    python -m classlens build_edition_from_csv /data/csv --edition 202425
    python -m classlens coverage_report /data/extracts --out /data/reports/coverage
"""

from __future__ import annotations

import argparse
import sys

from classlens.catalog import QUERIES
from classlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="classlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for job tables")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the whole result as Parquet here")
    parser.add_argument("--edition", type=int, default=None,
                        help="school year to build from CSV files, such as 202425")
    args = parser.parse_args(argv)
    if args.query == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error("give a query name from 'list' and a data folder")
    if args.edition and args.query != "build_edition_from_csv":
        parser.error("only build_edition_from_csv takes an edition")
    spark = build_session(
        master=args.master,
        shuffle_partitions=args.shuffle_partitions,
        checkpoint_dir=args.checkpoint_dir,
    )
    edition = [args.edition] if args.edition else []
    result = QUERIES[args.query](spark, args.data_dir, *edition)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
