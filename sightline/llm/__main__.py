"""Command-line interface for corpus queries: ``python -m sightline.llm QUERY --data-dir FOLDER --out-dir FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sightline.llm import queries
from sightline.session import session_builder
from sightline.sources.store import Output


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query, write its output to the ``result`` table, and print the table's directory."""
    parser = argparse.ArgumentParser(
        prog="sightline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with the tables, such as documents.parquet",
        )
        subparser.add_argument("--out-dir", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = (
        spark or session_builder(f"sightline {options.query.__name__}").getOrCreate()
    )
    result_table = Output(spark, options.out_dir).table("result")
    result_table.replace(options.query(spark, options.data_dir))
    print(result_table.latest_folder())


if __name__ == "__main__":
    main()
