"""Run a predefined corpus query and write the result as Parquet. The output folder must not already exist."""

import argparse
import inspect
from collections.abc import Sequence

from tallyshelf.llm import queries
from tallyshelf.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyshelf.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with documents, labels and benchmark",
        )
        subparser.add_argument("--output-dir", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
