"""Command-line interface: run a job file, or list and run the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from tailrace.jobs import load_job
from tailrace.queries.catalog import all_queries
from tailrace.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "run", help="run the job that a JSON file declares"
    ).add_argument("job_file", type=Path)
    subparsers.add_parser("list", help="list the queries")
    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query_parser.add_argument(
        "--home", help="for a stream: keep its state in this folder, and resume from it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tailrace").setLevel(logging.INFO)

    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "run":
        load_job(args.job_file.read_text()).run(build_session(args.master))
    else:
        query = all_queries()[args.name]
        query_kwargs = {"home": args.home} if args.home else {}
        if query_kwargs and "home" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} cannot resume, so it takes no --home")
        result_df = query(build_session(args.master), args.data_dir, **query_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
