"""Submitting independent Spark jobs at the same time.

Writing twelve curated tables or ten reports is twelve or ten independent
jobs.  Spark runs jobs submitted from several driver threads concurrently, so
small jobs share the executors instead of queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_WORKERS = 4


def map_jobs(fn: Callable[[T], R], items: Iterable[T], workers: int = DEFAULT_WORKERS) -> list[R]:
    """``[fn(x) for x in items]`` with up to ``workers`` jobs in flight; results keep item order."""
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
