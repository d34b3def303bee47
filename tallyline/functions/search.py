"""Binary search in a constant array, as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if lambdas inside `body` reference it repeatedly."""
    return F.transform(F.array(value), body)[0]


def constant_array(json_array: str, element_type: str) -> Column:
    """Build a sorted array that is constant-folded into one literal, avoiding the per-element JVM calls of ``lit``."""
    return F.sort_array(F.from_json(F.lit(json_array), f"array<{element_type}>"))


def bucket_index(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Return how many of the `num_bounds` ascending `bounds` are at most `value`, or 0 if `value` is null."""
    if not num_bounds:
        return F.lit(0)
    steps = F.lit([2**power for power in reversed(range(num_bounds.bit_length()))])

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda i, step: F.when(
                F.get(bounds, i + step - 1) <= target, i + step
            ).otherwise(i),
        )

    return let(value, binary_search)
