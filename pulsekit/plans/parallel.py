"""Running independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(writes: list[Callable[[], None]], parallel: int = 4) -> None:
    """Submit independent write jobs side by side and wait for all of them.

    Small outputs each leave most of the cluster idle; running them as
    concurrent Spark jobs overlaps their scheduling and I/O.  The first
    failure is raised once every job has finished.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()
