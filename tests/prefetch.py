"""Run small Spark queries concurrently. On tiny tables they are mostly idle, so this saves minutes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def prefetch_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `run_case(case)` for the `case` parameter of every selected test that uses the calling fixture."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)
