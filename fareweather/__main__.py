"""Run a named query from the command line.

    python -m fareweather QUERY TABLES_DIR [--out PATH] [--show N] [--explain] [--master URL]

``TABLES_DIR`` holds the input tables as ``<name>.parquet``. With ``--out`` the result
is written there as Parquet (replacing it); with ``--explain`` the formatted physical
plan is printed instead of running the query; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fareweather.plans import queries
from fareweather.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__
        and name not in queries.INPUT_READERS
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    names = available()
    parser = argparse.ArgumentParser(prog="fareweather", description="Run a named trip or weather query.")
    parser.add_argument("query", choices=sorted(names))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--explain", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(f"fareweather-{args.query}", master=args.master)
    df = names[args.query](spark, args.tables_dir)
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
