"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyline.plans import (
    learning,
    links,
    loads,
    merges,
    posts,
    ranks,
    streams,
    suites,
    text,
    trips,
    visits,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        text,
        links,
        ranks,
        visits,
        posts,
        trips,
        loads,
        suites,
        merges,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
