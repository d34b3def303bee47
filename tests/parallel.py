"""Run a test's parametrized cases concurrently. Small Spark jobs mostly wait, so this is much faster."""

import functools
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pytest


def parametrize_concurrently(
    argnames: str | Sequence[str], cases: Iterable, **options
) -> Callable:
    """Parametrize a test like ``pytest.mark.parametrize``, but run its cases in a thread pool.

    Only use this for tests that do not patch anything or change configuration. The first case pytest invokes
    runs all cases, each with its own ``tmp_path``. Results are still reported per case.
    """
    cases = list(cases)
    case_kwargs = [
        {argnames: case} if isinstance(argnames, str) else dict(zip(argnames, case))
        for case in cases
    ]

    def decorator(test_func: Callable) -> Callable:
        futures = []

        def run_case(index: int, fixtures: dict) -> None:
            if "tmp_path" in fixtures:
                fixtures = {**fixtures, "tmp_path": fixtures["tmp_path"] / str(index)}
                fixtures["tmp_path"].mkdir()
            test_func(**fixtures | case_kwargs[index])

        @functools.wraps(test_func)
        def wrapper(**kwargs) -> None:
            if not futures:
                with ThreadPoolExecutor(4) as pool:
                    futures.extend(
                        [
                            pool.submit(run_case, index, kwargs)
                            for index in range(len(cases))
                        ]
                    )
            futures[
                case_kwargs.index({name: kwargs[name] for name in case_kwargs[0]})
            ].result()

        return pytest.mark.parametrize(argnames, cases, **options)(wrapper)

    return decorator
