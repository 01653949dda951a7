"""Run a corpus job by name: ``python -m shoptrail.llm <job> --data <folder> --save <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import jobs
from shoptrail.session import build_session

JOBS = (
    jobs.embedding_duplicates,
    jobs.document_shards,
    jobs.token_file_index,
    jobs.url_verdicts,
    jobs.similar_documents,
    jobs.chat_sequences,
    jobs.source_mix,
    jobs.toxicity_scores,
    jobs.byte_pair_round_trip,
    jobs.exact_copies,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shoptrail.llm", description="Training-data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(job.__name__, help=docstring.splitlines()[0])
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new Parquet folder for the result"
        )
        for name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", metavar="FOLDER")
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (options.pop(name) for name in ("job", "data", "save"))
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
