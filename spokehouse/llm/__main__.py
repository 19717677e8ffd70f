"""`python -m spokehouse.llm QUERY FOLDER`: apply one operator to a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from spokehouse.llm import queries
from spokehouse.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokehouse.llm")
    subparsers = parser.add_subparsers(required=True)
    for name, query_func in inspect.getmembers(queries, inspect.isfunction):
        if "data_dir" in inspect.signature(query_func).parameters:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query_func))
            subparser.add_argument("data", help="folder that holds <table>.parquet")
            subparser.add_argument(
                "--output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query_func)
    args = parser.parse_args(argv)
    result = args.query(start_session(f"spokehouse {args.query.__name__}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
