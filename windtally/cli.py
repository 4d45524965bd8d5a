"""Command-line interface: ``python -m windtally <job> <data folder> [options]``."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from windtally.catalog import all_jobs
from windtally.runtime.session import create_session
from windtally.sinks.tables import create_writer


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="windtally")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the study's Parquet tables"
        )
        _add_job_options(subparser, job)
        group = subparser.add_argument_group("session and result")
        group.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        group.add_argument("--conf", metavar="KEY=VALUE", action="append", default=[])
        group.add_argument(
            "--save", metavar="NEW_FOLDER", help="store the returned table here"
        )
        group.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        group.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and print or save the resulting DataFrame."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, save_path, fmt, n_rows = map(
        options.pop, ("job", "master", "save", "format", "show")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("windtally").setLevel(logging.INFO)
    result_df = all_jobs()[job_name](
        spark or create_session(master, spark_conf), **options
    )
    if save_path:
        create_writer(result_df, fmt).save(save_path)
    else:
        result_df.show(n_rows, truncate=40)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        elif parameter.default is None:
            kwargs = {}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, **kwargs, **_argparse_type_options(parameter.annotation)
        )


def _argparse_type_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing the annotated type."""
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        annotation = typing.get_args(annotation)[0]
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is tuple:
        return {"type": type_args[0], "nargs": 2, "metavar": ("FIRST", "LAST")}
    return {"type": type_args[0], "nargs": "+"} if type_args else {"type": annotation}
