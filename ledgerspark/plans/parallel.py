"""Running independent Spark jobs of one refresh concurrently.

Spark schedules jobs submitted from several driver threads side by side, so a
refresh that writes many small tables keeps the cluster busy instead of
waiting for each write in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_WORKERS = 4


def run_all(tasks: dict[str, Callable[[], object]], workers: int = DEFAULT_WORKERS) -> dict[str, object]:
    """Run each task in a thread pool; results keep the task order. The first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
