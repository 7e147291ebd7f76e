"""Command-line interface: list the built-in jobs, run one, or run an end-to-end study on raw files."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from calibrant.models.boosting import BoostingSettings
from calibrant.plans import SEED
from calibrant.plans.catalog import JOBS, SUBJECTS
from calibrant.plans.motor.intervals import ALPHA
from calibrant.plans.motor.study import run_motor_study
from calibrant.plans.news.models import SET_ALPHA
from calibrant.plans.news.study import run_news_study
from calibrant.session import build_session

_SIZE_OPTIONS = {
    "n_trials": "how many random settings a search tries",
    "train_size": "the training rows of a backtest trial",
    "calib_size": "the calibration rows of a backtest trial or batch",
    "valid_size": "the validation rows of a backtest trial",
    "max_fit_rows": "the most training articles that a forest is grown on",
}
_SETTINGS_OPTIONS = ("settings", "frequency_settings", "severity_settings")
_JOB_PARAMETERS = {
    "state": "output",
    **{name: name for name in ("alpha", "seed", *_SIZE_OPTIONS, *_SETTINGS_OPTIONS)},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list())
        return
    if options.command == "run":
        job_parameters = inspect.signature(JOBS[options.job]).parameters
        for flag, parameter in _JOB_PARAMETERS.items():
            if getattr(options, flag) is not None and parameter not in job_parameters:
                parser.error(f"{options.job} does not take {_format_flag(flag)}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("calibrant").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    result_df = options.compute(build_session(f"calibrant {options.command}"), options)
    if options.command == "run" and options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="calibrant", description="Split conformal prediction on Spark."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log the figures that jobs report"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="the folder that holds the Parquet tables"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--state", help="the folder from which a load, study or streaming job resumes"
    )
    run_parser.add_argument(
        "--alpha",
        type=float,
        help="the allowed miss rate, in place of the job's default",
    )
    run_parser.add_argument(
        "--seed", type=int, help="the seed of a split, sample or shuffle"
    )
    for name, help_text in _SIZE_OPTIONS.items():
        run_parser.add_argument(_format_flag(name), type=int, help=help_text)
    for name in _SETTINGS_OPTIONS:
        run_parser.add_argument(
            _format_flag(name),
            type=json.loads,
            help='model settings as JSON, such as {"max_rounds": 300}',
        )
    run_parser.set_defaults(compute=_run_job)

    motor_parser = subparsers.add_parser(
        "motor-study", help="from policy and claim CSV files to loss intervals"
    )
    motor_parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds policies.csv and claims.csv",
    )
    motor_parser.add_argument(
        "--by-name",
        action="store_true",
        help="find columns by header, and allow quoted line breaks",
    )
    motor_parser.set_defaults(compute=_run_motor_study)
    news_parser = subparsers.add_parser(
        "news-study", help="from a JSON-lines file of articles to category sets"
    )
    news_parser.add_argument(
        "--input", required=True, help="a JSON-lines file, or a folder of them"
    )
    news_parser.add_argument(
        "--stop-words",
        help="a text file with one word per line (default: Spark's English list)",
    )
    news_parser.set_defaults(compute=_run_news_study)
    for study_parser, alpha in ((motor_parser, ALPHA), (news_parser, SET_ALPHA)):
        study_parser.add_argument(
            "--output",
            required=True,
            help="the folder for all outputs; reuse it to resume",
        )
        study_parser.add_argument(
            "--alpha",
            type=float,
            default=alpha,
            help="the allowed miss rate (default: %(default)s)",
        )
        study_parser.add_argument(
            "--seed",
            type=int,
            default=SEED,
            help="the seed of all draws (default: %(default)s)",
        )
    return parser


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _format_job_list() -> str:
    lines = []
    for module in SUBJECTS:
        lines += ["", inspect.getdoc(module)]
        lines += [
            f"  {name}: {inspect.getdoc(JOBS[name]).splitlines()[0]}"
            for name in module.__all__
        ]
    return "\n".join(lines).lstrip()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    kwargs = {
        name: value
        for flag, name in _JOB_PARAMETERS.items()
        if (value := getattr(options, flag)) is not None
    }
    for name in kwargs.keys() & _SETTINGS_OPTIONS:
        defaults = (
            inspect.signature(JOBS[options.job]).parameters[name].default
            or BoostingSettings()
        )
        kwargs[name] = replace(defaults, **kwargs[name])
    return JOBS[options.job](spark, options.tables, **kwargs)


def _run_motor_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_motor_study(
        spark,
        options.input,
        options.output,
        options.alpha,
        options.seed,
        by_name=options.by_name,
    )


def _run_news_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stop_words_df = spark.read.text(options.stop_words) if options.stop_words else None
    return run_news_study(
        spark, options.input, options.output, options.alpha, options.seed, stop_words_df
    )
