"""Run one corpus query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser

from tillhouse.llm import queries
from tillhouse.session import get_cluster_session, get_local_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main() -> None:
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = get_local_session(args.local) if args.local else get_cluster_session()
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
