"""Command-line interface to list jobs, run a job, or train models from a CSV file."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from staywise.plans import (
    evaluation,
    fitting,
    history,
    loading,
    preparation,
    profiling,
    scoring,
    selection,
    serving,
    stages,
    tuning,
)
from staywise.session import build_session
from staywise.settings import Settings
from staywise.sources.csv_files import read_csv
from staywise.sources.storage import Store
from staywise.streaming import jobs as streams

_JOB_MODULES = (
    loading,
    preparation,
    profiling,
    selection,
    fitting,
    tuning,
    serving,
    scoring,
    evaluation,
    history,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job-module functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv`` by default) and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    result = _run_job(args) if args.command == "run" else _train(args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _run_job(args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    dir_kwargs = {
        name: path
        for name in ("out_dir", "release_dir")
        if (path := getattr(args, name))
    }
    unsupported = sorted(set(dir_kwargs) - set(inspect.signature(job).parameters))
    if unsupported:
        raise SystemExit(f"{args.job} takes no {' or '.join(unsupported)}")
    return job(build_session(args.master), args.data_dir, **dir_kwargs)


def _train(args: argparse.Namespace) -> DataFrame:
    settings = Settings(**args.settings)
    store = Store(build_session(args.master), args.out_dir)
    if args.resume:
        return stages.resume(store, settings)
    if args.csv:
        stages.clean(
            store, read_csv(store.spark, args.csv, args.schema, args.multi_line)
        )
    return stages.run_from(args.redo or "encode", store, settings)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--save", help="write the result to this new Parquet table, not the screen"
    )

    parser = argparse.ArgumentParser(
        prog="staywise", description="Churn analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[common], help="run one job on a folder of tables"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--out-dir", help="where the job keeps the tables and reports that it writes"
    )
    run.add_argument(
        "--release-dir", help="the saved models, if they are not in data_dir"
    )

    train = commands.add_parser(
        "train", parents=[common], help="go from CSV to models and reports"
    )
    train.add_argument("out_dir", help="where every stage keeps its results")
    mode = train.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--csv", help="a file or folder of labelled customers with one header"
    )
    mode.add_argument(
        "--resume", action="store_true", help="go on where the last run stopped"
    )
    mode.add_argument(
        "--redo", choices=stages.MODELLING_STAGES, help="run again from this stage"
    )
    train.add_argument(
        "--schema", help="the CSV's columns as 'name type, ...'; inferred otherwise"
    )
    train.add_argument(
        "--multi-line", action="store_true", help="allow quoted line breaks"
    )
    train.add_argument(
        "--settings", type=json.loads, default={}, help="Settings fields, as JSON"
    )
    return parser
