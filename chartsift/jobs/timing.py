"""Log one line per step with its metrics and elapsed time."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def logged_step(log: logging.Logger, step: str) -> Iterator[dict]:
    """Yield a dict for metrics, and log them with the elapsed time if the block succeeds."""
    start_time, metrics = time.monotonic(), {}
    yield metrics
    summary = "".join(f"{name}={value}, " for name, value in metrics.items())
    log.info("%s: %s%.1f s", step, summary, time.monotonic() - start_time)
