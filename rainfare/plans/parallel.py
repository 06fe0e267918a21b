"""Running independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target


def concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so a
    stage that leaves cores idle (a small write, a single-file scan) overlaps
    with the others instead of running after them. The first failure is
    raised once every step has finished.
    """
    if len(steps) == 1:
        return [steps[0]()]
    # Threads keep the caller's job group and scheduler pool.
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(inheritable_thread_target(step)) for step in steps]
        return [f.result() for f in futures]
