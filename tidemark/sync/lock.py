"""A lease-based distributed lock that prevents concurrent runs on a table."""

import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from tidemark.storage import Folder

DEFAULT_LEASE = timedelta(minutes=15)

_RENEWALS_PER_LEASE = 3


class TableLocked(RuntimeError):
    """Raised when another run holds the table lock."""


@contextmanager
def table_lock(
    spark: SparkSession, path: str, lease: timedelta = DEFAULT_LEASE
) -> Iterator[None]:
    """Lock the table at `path` for the duration of a `with` block, or raise `TableLocked`.

    Each run writes its claim next to the table before checking for other claims, so two runs cannot
    both acquire the lock. A heartbeat thread renews the lease while the run is active. If the run
    is killed, its claim expires after `lease`.
    """
    lock_dir = Folder(spark, path.rstrip("/") + ".locks")
    claim = lock_dir.fresh_child("run-")
    released = threading.Event()

    def renew_until_released() -> None:
        while not released.wait(lease.total_seconds() / _RENEWALS_PER_LEASE):
            _renew_lease(claim, lease)

    with ExitStack() as stack:
        stack.callback(claim.discard)
        _renew_lease(claim, lease)
        other_claims = (
            c for c in map(lock_dir.child, lock_dir.names()) if c.path != claim.path
        )
        if any(map(_has_active_lease, other_claims)):
            raise TableLocked(f"another run holds {path}")
        heartbeat_thread = threading.Thread(target=renew_until_released, daemon=True)
        heartbeat_thread.start()
        stack.callback(heartbeat_thread.join)
        stack.callback(released.set)
        yield


def _renew_lease(claim: Folder, lease: timedelta) -> None:
    claim.child(str(time.time() + lease.total_seconds())).create()


def _has_active_lease(claim: Folder) -> bool:
    return any(float(expiry) > time.time() for expiry in claim.names())
