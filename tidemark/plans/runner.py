"""List the ready-made jobs, describe one, or run it on a folder of Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    activity,
    audits,
    estimates,
    feeds,
    history,
    merges,
    reports,
    steps,
    streams,
    syncs,
    upkeep,
)
from tidemark.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    syncs,
    streams,
    merges,
    upkeep,
    audits,
    history,
    activity,
    feeds,
    estimates,
    reports,
    steps,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in `MODULES` that take `data_dir`, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, defaulting to the command-line arguments."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="tidemark.plans", description=__doc__)
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="omit it to list all"
    )
    parser.add_argument("data_dir", nargs="?", help="omit it to read what the job does")
    parser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:26}{job.__doc__.splitlines()[0]}")
    elif args.data_dir is None:
        print(inspect.getdoc(jobs[args.job]))
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tidemark").setLevel(logging.INFO)
        result = jobs[args.job](build_session(f"tidemark {args.job}"), args.data_dir)
        if args.output is None:
            result.show(truncate=False)
        else:
            result.write.parquet(args.output, compression="zstd")
