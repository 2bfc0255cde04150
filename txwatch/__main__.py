"""Run a named query over a folder of tables and store its result.

    python -m txwatch detect_all /data/cards --out /data/alarms
    python -m txwatch --list

The result is written as Parquet (or JSON lines with --format json),
replacing what was there. Queries that stage output use the session's
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from txwatch.plans import queries, streams


def named_queries() -> dict:
    found = {}
    for module in (queries, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txwatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("tables_dir", nargs="?", help="folder with card_events, card_holders, bus_records")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--list", action="store_true", help="list query names")
    args = parser.parse_args(argv)
    available = named_queries()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.query and args.tables_dir and args.out):
        parser.error("query, tables_dir and --out are required")
    if args.query not in available:
        parser.error(f"unknown query {args.query!r}; see --list")
    from txwatch.session import build_session

    spark = build_session(app_name=f"txwatch-{args.query}")
    result = available[args.query](spark, args.tables_dir)
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
