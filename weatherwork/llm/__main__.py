"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse

from weatherwork.llm import queries
from weatherwork.session import build_session


def main() -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m weatherwork.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL_QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_folder")
        subparser.add_argument("output_folder", help="must not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = build_session(args.query.__name__)
    args.query(spark, args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
