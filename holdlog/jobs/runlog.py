"""Log each job's start, end and duration using standard Python logging."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

log = logging.getLogger("holdlog")


@contextmanager
def logged_run(job: str) -> Iterator[None]:
    """Log a job's start and its completion or failure. Usable as a context manager or a decorator."""
    start_time = time.monotonic()
    log.info("%s started at %s", job, _utc_now_iso())
    try:
        yield
    except BaseException:
        log.error(
            "%s stopped at %s after %.1f s",
            job,
            _utc_now_iso(),
            time.monotonic() - start_time,
        )
        raise
    log.info(
        "%s finished at %s in %.1f s",
        job,
        _utc_now_iso(),
        time.monotonic() - start_time,
    )


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
