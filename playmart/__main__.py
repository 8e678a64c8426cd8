"""Command line: build the warehouse, print leaderboards, save chart data, run any query.

    python -m playmart build --song-data PATH --log-data PATH --output ROOT [--format json] [--resume]
    python -m playmart leaderboards --warehouse ROOT [--output DIR]
    python -m playmart charts (--warehouse ROOT | --log-data PATH) --output DIR
    python -m playmart query NAME DATA_DIR [--rows N]

Paths may be local or any Hadoop URI.  The session comes from
``create_session``; ``--master`` overrides its master.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from playmart import jobs
from playmart.plans import build, dashboards
from playmart.session import create_session
from playmart.sources.feeds import read_activity_log
from playmart.sources.storage import fresh_dir
from playmart.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m playmart", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="build the five warehouse tables from the feeds")
    b.add_argument("--song-data", required=True)
    b.add_argument("--log-data", required=True)
    b.add_argument("--output", required=True, help="warehouse root")
    b.add_argument("--format", default=None, choices=["json", "parquet"])
    b.add_argument("--resume", action="store_true", help="finish a stopped build of the same inputs")

    lb = sub.add_parser("leaderboards", help="print the four leaderboards of a warehouse")
    lb.add_argument("--warehouse", required=True)
    lb.add_argument("--output", default=None, help="folder for the stored boards")

    ch = sub.add_parser("charts", help="save the six chart aggregates and their SVG charts")
    ch.add_argument("--warehouse", default=None)
    ch.add_argument("--log-data", default=None)
    ch.add_argument("--format", default=None, choices=["json", "parquet"])
    ch.add_argument("--output", required=True)

    q = sub.add_parser("query", help="run one query over a folder of <name>.parquet tables")
    q.add_argument("name", choices=sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                                          if _is_query(f)))
    q.add_argument("data_dir")
    q.add_argument("--rows", type=int, default=20)
    return parser


def _is_query(func) -> bool:
    params = list(inspect.signature(func).parameters)
    return params == ["spark", "data_dir"] and not func.__name__.startswith("_") and func.__doc__


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = create_session("playmart", master=args.master)
    if args.command == "build":
        run = build.resume_build_warehouse if args.resume else build.build_warehouse
        run(spark, args.song_data, args.log_data, args.output, args.format).show(truncate=False)
    elif args.command == "leaderboards":
        tables = Warehouse(spark, args.warehouse).tables()
        dashboards.leaderboard_report(tables, args.output or fresh_dir(spark, "leaderboards"))
    elif args.command == "charts":
        wh = Warehouse(spark, args.warehouse) if args.warehouse else None
        tables = wh.tables() if wh is not None and wh.exists() else None
        log = read_activity_log(spark, args.log_data, args.format) if args.log_data else None
        if tables is None and log is None:
            raise SystemExit("charts needs an existing --warehouse or a --log-data feed")
        dashboards.chart_data_report(tables, log, args.output).groupBy("chart").count().show()
    else:
        getattr(jobs, args.name)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
