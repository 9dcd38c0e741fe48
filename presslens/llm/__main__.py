"""Run one training-data operator on a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from presslens.llm import queries
from presslens.session import build_session
from presslens.sources.workspace import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report to the output directory, which must not already exist."""
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="presslens.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder with the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="folder to write"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with temporary_tables(spark):
        reports[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
