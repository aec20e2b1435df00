"""Command-line interface: list jobs, run a job, or analyse a directory of input CSV files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from gapsmith.catalog import JOBS
from gapsmith.plans.deliveries import analyse_files
from gapsmith.session import build_session
from gapsmith.sources.deliveries import NULL_TOKENS
from gapsmith.sources.outputs import OutputFolder


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapsmith", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="the folder of tables")

    analyse_parser = subparsers.add_parser(
        "analyse", help="run the whole analysis on a folder of CSV files of people"
    )
    analyse_parser.add_argument("folder")
    analyse_parser.add_argument(
        "--null-tokens",
        nargs="*",
        default=NULL_TOKENS,
        help="the texts that mean missing",
    )
    analyse_parser.add_argument(
        "--by-position",
        action="store_true",
        help="take the fields in order and ignore the header",
    )
    analyse_parser.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="let a quoted field run over several lines",
    )

    for subparser in (run_parser, analyse_parser):
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the result and the job's other outputs",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return

    spark = build_session()
    output = OutputFolder(spark, args.command, args.output)
    if args.command == "analyse":
        csv_options = {
            name: getattr(args, name)
            for name in ("null_tokens", "by_position", "quoted_line_breaks")
        }
        result_df = analyse_files(args.folder, output, **csv_options)
    else:
        job = JOBS[args.job]
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        result_df = (
            job(spark, args.data, output.path)
            if accepts_output_dir
            else job(spark, args.data)
        )
    output.write("result", result_df).show()
