"""Run any job from the command line: ``python -m basinframe <job> --data-dir <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from basinframe import streaming, study
from basinframe.plans import (
    climate,
    context,
    forecast,
    hydrology,
    inventory,
    master,
    quality,
    risk,
)
from basinframe.runtime import build_session, session_settings
from basinframe.sinks import Artifacts

_JOB_PACKAGES = (
    master,
    climate,
    hydrology,
    quality,
    context,
    risk,
    forecast,
    inventory,
    streaming,
)
_JOB_OPTIONS = {
    "every": "keep running with this interval, e.g. '1 hour'",
    "landing_dir": "folder of landed xlsx and CSV files",
    "matrix_dir": "a published basin_training_matrix to start from",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(package, name)
        for package in _JOB_PACKAGES
        for name in package.__all__
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basinframe", description="Run a river-basin data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the raw tables"
        )
        job_parser.add_argument(
            "--output-dir", required=True, help="folder for tables and reports"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        settings = job_parser.add_argument_group(
            "study settings", study.StudyConfig.__doc__
        )
        for setting in fields(study.StudyConfig):
            option = setting.name.replace("_", "-")
            key = study.SETTING_PREFIX + setting.name
            settings.add_argument(
                f"--{option}", dest=key, metavar="", default=argparse.SUPPRESS
            )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _JOB_OPTIONS:
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    help=_JOB_OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not write its own output, save its result under the job name."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("basinframe").setLevel(logging.INFO)
    name = args.pop("job")
    spark = build_session(args.pop("master"))
    job = jobs()[name]
    override_keys = [key for key in args if key.startswith(study.SETTING_PREFIX)]
    with session_settings(
        spark, {key: args.pop(key) for key in override_keys}, exclusive=False
    ):
        if "output_dir" in inspect.signature(job).parameters:
            job(spark, **args)
        else:
            Artifacts(spark, args["output_dir"]).write(
                name, job(spark, args["data_dir"])
            )
