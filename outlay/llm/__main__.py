"""``python -m outlay.llm QUERY DATA_DIR OUTPUT``: run an operator query and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from outlay.llm.queries import QUERIES
from outlay.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "outlay.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument(
        "data_dir",
        help="the folder of the documents, pages, labels and benchmark tables",
    )
    parser.add_argument("output", help="a new Parquet dataset for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](create_session(), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
