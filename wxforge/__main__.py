"""Run one job over a folder of tables and write its result.

    python -m wxforge list
    python -m wxforge run missing_daily_days --root /data/tables --out /data/out/gaps
    python -m wxforge run plan_daily_fetch --root /data/tables --out /data/out/plan --param as_of=2024-06-15

Jobs are the functions of ``wxforge.plans`` and ``wxforge.streaming`` that take
``(spark, root, ...)``; ``--param name=value`` passes keyword parameters (dates as
``YYYY-MM-DD``, lists comma-separated).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from wxforge import streaming
from wxforge.plans import areas, daily, hourly, responses, stations

MODULES = [areas, daily, hourly, responses, stations, streaming]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("run_", "_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def parse_value(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    if "," in text:
        return [t for t in text.split(",") if t]
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m wxforge list'")
    params = dict(p.split("=", 1) for p in args.param)
    from wxforge.session import build_session
    spark = build_session(app_name=f"wxforge-{args.job}")
    df = registry[args.job](spark, args.root, **{k: parse_value(v) for k, v in params.items()})
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
