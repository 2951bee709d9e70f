"""Run the slow part of many test cases concurrently, since a single job on small inputs leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run`` to a thread pool with the parameters of each selected test that uses the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(item.callspec.params.values())
        for item in dependent_tests
        if item.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
