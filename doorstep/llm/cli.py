"""Command-line interface for the corpus jobs. See ``python -m doorstep.llm --help``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import DoorstepError
from doorstep.llm import jobs
from doorstep.session import build_session
from doorstep.sources.store import Store

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        jobs.lattice_likelihood,
        jobs.url_verdicts,
        jobs.encoded_documents,
        jobs.personal_data,
        jobs.document_trees,
        jobs.document_token_counts,
        jobs.quality_scores,
        jobs.near_duplicate_groups,
        jobs.benchmark_contamination,
        jobs.deduplicated_passages,
    )
}


def _parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the result table"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Mapping[str, Job] = JOBS) -> None:
    """Run a job from ``offered`` and write its result as a new table version under the job name."""
    options = _parser(offered).parse_args(argv)
    spark = build_session()
    try:
        result_df = offered[options.job](spark, options.input)
        stored_df = Store(spark, options.output).replace(options.job, result_df)
    except DoorstepError as error:
        raise SystemExit(f"doorstep: {error}") from error
    print(f"{options.job}: {stored_df.count():,} rows")
