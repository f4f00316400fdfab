"""Command-line interface: ``python -m stayledger <job> --source <folder> [--target <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from stayledger.registry import Job, discover_jobs
from stayledger.session import build_session
from stayledger.sources.snapshots import Snapshot
from stayledger.streaming.runner import Pace


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayledger", description="Run a hotel data job."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            action="append",
            required=True,
            help="folder of input tables; if repeated, later folders take precedence",
        )
        subparser.add_argument(
            "--target", help="folder to publish to; without it, show a preview"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    target = options["target"]
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    spark = build_session(f"stayledger {job.__name__}")
    result_df = job(spark, **options)
    if not target:
        result_df.show()
        return
    snapshot = Snapshot(spark, target)
    for table in snapshot.tables:
        print(f"{table}: {' '.join(snapshot.paths(table))}")


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.annotation is Pace:
            parser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
            parser.add_argument(
                "--interval", help="keep running, with a batch every so often"
            )
        elif param.kind is param.KEYWORD_ONLY:
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=int if param.annotation in (int, int | None) else str,
                default=param.default,
                help=None if param.default is None else "default: %(default)s",
            )
