"""Metrics that a job reports alongside its result: skipped lines, iteration counts, model quality, output folders.

Every metric is logged. To access the values programmatically, wrap the job::

    with metrics.collect() as job_metrics:
        orphan_pages(spark, inputs)
    job_metrics["link_lines.skipped"]
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

_log = logging.getLogger("tallyline")
_collectors: ContextVar[tuple[dict[str, Any], ...]] = ContextVar(
    "collectors", default=()
)


def record(name: str, value: Any) -> None:
    """Log a metric and store it in every active collector."""
    _log.info("%s: %s", name, value)
    for collector in _collectors.get():
        collector[name] = value


@contextmanager
def collect() -> Iterator[dict[str, Any]]:
    """Collect the metrics recorded inside the ``with`` block."""
    collector: dict[str, Any] = {}
    token = _collectors.set((*_collectors.get(), collector))
    try:
        yield collector
    finally:
        _collectors.reset(token)
