"""Run one corpus query from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from mainsight.cli import public_functions
from mainsight.llm import queries
from mainsight.session import build_session

QUERIES = public_functions(queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m mainsight.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=sorted(QUERIES), metavar="name")
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(args.master), args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
