"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from caderneta.catalog import discover_jobs
from caderneta.session import build_session
from caderneta.sources.store import Store


def _infer_argument_options(default: object) -> dict:
    """Infer an option's argparse settings from its default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, date):
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if isinstance(default, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    if isinstance(default, tuple):
        return {"type": type(default[0]) if default else str, "nargs": "+"}
    return {"type": str if default is None else type(default)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caderneta", description="Cost-of-living and credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data-dir",
            default=".",
            help="folder with the input tables (default: this one)",
        )
        subparser.add_argument(
            "--out-dir",
            help="folder for the results (default: a new one in spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **_infer_argument_options(param.default),
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. If it writes no output itself and --out-dir is set, write its result there under the job name."""
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    job_name, data_dir, out_dir, rows_to_show = (
        options.pop(key) for key in ("job", "data_dir", "out_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caderneta").setLevel(logging.INFO)
    job = discover_jobs()[job_name]
    spark = build_session()
    try:
        if "out_dir" in inspect.signature(job).parameters:
            result = job(spark, data_dir, out_dir, **options)
        else:
            result = job(spark, data_dir, **options)
            if out_dir:
                result = Store(spark, out_dir).write(job_name, result)
    except FileNotFoundError as error:
        parser.exit(1, f"caderneta: {error}\n")
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
