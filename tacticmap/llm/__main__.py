"""CLI entry point: ``python -m tacticmap.llm <query> --data <folder> --output <new folder>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tacticmap.llm import queries
from tacticmap.session import build_session

QUERIES = (
    queries.source_mixing,
    queries.mixture_packing,
    queries.exact_top_k,
    queries.embedding_near_dedup,
    queries.simhash_near_dedup,
    queries.substring_dedup,
    queries.line_dedup,
    queries.url_filter,
    queries.suffix_array_dedup,
    queries.quality_classifier,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write the full result as Parquet."""
    parser = ArgumentParser(
        prog="tacticmap.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of tables named <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
