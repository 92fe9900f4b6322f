"""Run one named job against a snapshot folder.

    python -m shoplake top_products_by_revenue /data/shop --show 10
    python -m shoplake checkout_orders /data/shop --out /data/results/checkout

``--out`` writes the result as Parquet to a new folder; without it the first
rows are printed.  ``--master`` picks the Spark master for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from shoplake import jobs
from shoplake.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("snapshot", help="folder holding one Parquet dataset per shop table")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.snapshot)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
