"""Sync or maintain the table that a settings file describes.

The exit code is 0 if all went well or there was nothing to do, 2 if an incremental run has no
watermark to resume from, 3 if the lake disagrees with the source, and 4 if a maintenance step
found the table locked.
"""

import argparse
import logging
import sys
import time
from collections.abc import Sequence
from datetime import date

from tidemark.lake import hudi
from tidemark.lake.table import RETAINED_COMMITS
from tidemark.session import build_session
from tidemark.sync.lock import TableLocked
from tidemark.sync.maintenance import Maintenance
from tidemark.sync.run import Outcome
from tidemark.sync.settings import MODES, SINKS, Settings, run_sync

log = logging.getLogger(__name__)

EXIT_LOCKED = 4


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse the subcommand and its options, defaulting to `sync` if only options are given."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--config", required=True, help="the table's JSON settings file"
        )
        return subparser

    sync = add_command("sync", "load what has changed in the source (the default)")
    sync.add_argument("--mode", choices=MODES, default=MODES[0])
    sync.add_argument("--sink", choices=SINKS, default=SINKS[0])
    sync.add_argument(
        "--validate", action="store_true", help="check row counts after the commit"
    )
    add_command("adopt", "start from the rows of a plain Parquet table").add_argument(
        "path"
    )
    add_command("audit", "count the differences from the source that no sync will heal")
    add_command("sweep", "remove the keys that the source has deleted for good")
    add_command("repair", "make the table equal to the source")
    backfill = add_command("backfill", "reload a range of days")
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    add_command("compact", "fold the pending changes into the base")
    add_command("resize", "merge small files and split oversized ones")
    add_command("rollback", "undo the last uncompacted runs").add_argument(
        "batches", type=int
    )
    add_command("register", "publish the table in the catalog").add_argument("name")
    superseded = add_command(
        "superseded", "list the folders that recent commits no longer use"
    )
    superseded.add_argument(
        "--keep", type=int, default=RETAINED_COMMITS, help="commits to keep"
    )

    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv = ["sync", *argv]
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(parse_arguments(sys.argv[1:] if argv is None else argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    command = options.pop("command")
    settings = Settings.from_file(options.pop("config"))
    spark_conf = hudi.SESSION_SETTINGS if options.get("sink") == "hudi" else {}
    spark = build_session(f"tidemark {command} {settings.source.table}", spark_conf)
    if command == "sync":
        start = time.monotonic()
        outcome = run_sync(spark, settings, **options).outcome
        log.info("Ended as %s after %.1f s", outcome, time.monotonic() - start)
        return outcome.exit_code

    try:
        result = getattr(Maintenance(spark, settings), command)(**options)
    except TableLocked as exc:
        log.error("Refused: %s", exc)
        return EXIT_LOCKED
    if result is not None:
        print(*result if isinstance(result, list) else [result], sep="\n")
    return Outcome.MISMATCH.exit_code if command == "audit" and result else 0
