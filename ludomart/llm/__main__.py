"""Apply one training-data operator to a folder of tables or archives, and write its result."""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ludomart.llm import queries
from ludomart.llm.warc_derivatives import derive_archives
from ludomart.session import build_session

Job = Callable[[SparkSession, str, str], None]

QUERIES = (
    queries.main_texts,
    queries.embedding_neighbours,
    queries.token_counts,
    queries.quality_verdicts,
    queries.rule_ablations,
    queries.document_languages,
    queries.personal_data_spans,
    queries.source_mix,
    queries.packed_pieces,
    queries.duplicate_classes,
)


def _into_parquet(query: Callable[[SparkSession, str], DataFrame]) -> Job:
    @wraps(query)
    def job(spark: SparkSession, data_dir: str, output_dir: str) -> None:
        query(spark, data_dir).write.parquet(output_dir)

    return job


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ludomart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (derive_archives, *map(_into_parquet, QUERIES)):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data", help="the folder with <table>.parquet, or with the archives"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data, args.output)


if __name__ == "__main__":
    main()
