"""Named job steps, so that errors identify which step failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("visitcast")


class StepFailed(RuntimeError):
    """Raised when a job fails at ``step``. The original exception is chained as the cause."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"Step '{step}' failed: {cause}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log a step's duration on success, or raise ``StepFailed`` on failure so that no later step runs."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StepFailed(name, error) from error
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
