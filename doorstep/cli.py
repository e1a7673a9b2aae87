"""Command-line interface. See ``python -m doorstep --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import DoorstepError
from doorstep.plans import importing
from doorstep.plans.cleaning import jobs as cleaning
from doorstep.plans.corrections import jobs as corrections
from doorstep.plans.dispatch import jobs as dispatch
from doorstep.plans.eta import jobs as eta
from doorstep.plans.features import jobs as features
from doorstep.plans.overview import dashboard, scenarios, stages
from doorstep.plans.staffing import jobs as staffing
from doorstep.plans.training import jobs as training
from doorstep.session import build_session
from doorstep.settings import PARSERS, SESSION_PREFIX, Settings
from doorstep.sources.store import Store
from doorstep.streaming import catalogue

_MODULES = (
    importing,
    cleaning,
    features,
    eta,
    training,
    dispatch,
    staffing,
    corrections,
)
_MODULES += (dashboard, stages, scenarios)
_JOB_PARAMETERS = (["spark", "input_dir"], ["spark", "input_dir", "output_dir"])
_MAX_DISPLAY_ROWS = 25


def _get_positional_params(function: Callable) -> list[str]:
    return inspect.getfullargspec(function).args


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch jobs by name: public functions whose signature is in ``_JOB_PARAMETERS``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_positional_params(function) in _JOB_PARAMETERS
    }


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    if "output_dir" in _get_positional_params(job):
        return job(spark, options.input, options.output)
    return Store(spark, options.output).replace(
        f"results/{options.job}", job(spark, options.input)
    )


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return stages.run_stage(spark, options.input, options.output, options.stage)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.output)
    streams = catalogue.Streams(
        store, options.input, options.landing, options.files_per_batch
    )
    job = getattr(streams, options.job)()
    if options.every is None:
        return job.catch_up()
    job.start(processingTime=options.every).awaitTermination()
    return job.result()


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.csv:
        importing.import_exports(spark, options.csv, options.input)
    if options.models:
        importing.import_models(spark, options.models, options.input)


def _print_report(spark: SparkSession, options: argparse.Namespace) -> None:
    report_df = Store(spark, options.output).read(f"reports/{options.name}")
    row_count = report_df.count()
    report_df.orderBy("_metadata.file_path", "_metadata.row_index").show(
        row_count, False, row_count == 1
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Last-mile delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    def add_command(
        name: str, handler: Callable, summary: str, has_output: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        if has_output:
            subparser.add_argument(
                "--output", required=True, help="folder for tables and reports"
            )
            for setting in PARSERS:
                default = str(getattr(Settings(), setting)).strip("()").replace(" ", "")
                subparser.add_argument(
                    f"--{setting.replace('_', '-')}", help=f"default: {default}"
                )
        return subparser

    add_command("run", _run_job, "run a batch job").add_argument(
        "job", choices=jobs(), metavar="job"
    )
    add_command("stage", _run_stage, "run one stage alone").add_argument(
        "stage", choices=stages.STAGES
    )

    stream_parser = add_command("stream", _run_stream, "run a streaming job")
    stream_parser.add_argument("job", choices=catalogue.STREAM_NAMES)
    stream_parser.add_argument(
        "--landing", required=True, help="has a folder of arrivals for each table"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    import_parser = add_command(
        "import", _run_import, "fill an input folder from text files", has_output=False
    )
    import_parser.add_argument(
        "--csv", help="file, folder or pattern of CSV order exports"
    )
    import_parser.add_argument(
        "--models", help="folder of LightGBM models named eta_p10.txt and so on"
    )

    report_parser = subparsers.add_parser(
        "report", help="print a stored report in full"
    )
    report_parser.set_defaults(run=_print_report)
    report_parser.add_argument("name", help="such as audit, training or staffing")
    report_parser.add_argument(
        "--output", required=True, help="folder that the job wrote to"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
        return
    overrides = {
        SESSION_PREFIX + name: value
        for name in PARSERS
        if (value := vars(options).get(name))
    }
    try:
        result_df = options.run(build_session(settings=overrides), options)
    except DoorstepError as error:
        raise SystemExit(f"doorstep: {error}") from error
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
