"""A bounded thread pool shared by all model fits in a process.

Parallelism is nested: a sweep runs model families, a family runs folds and a fold trains groups of trees. With a thread
pool at each level, hundreds of fits would hold their models and cached rows at once, so they share one small pool.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_FITS = 8
# Spark ML caches about half a kilobyte for each row of a running fit.
CACHED_ROWS_PER_CORE = 600_000
POOL_PROPERTY = "spark.scheduler.pool"
_THREAD_NAME_PREFIX = "tabwright-fit"

_thread_pool = ThreadPoolExecutor(MAX_CONCURRENT_FITS, _THREAD_NAME_PREFIX)
_active_fit_sizes: list[int] = []
_capacity_condition = threading.Condition()


def get_fit_concurrency(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows ``room_for`` allows to run concurrently."""
    return max(
        1,
        CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // max(n_rows, 1),
    )


@contextmanager
def room_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Reserve cache capacity for a fit, blocking until enough is available or no other fit is running.

    A large fit saturates all cores on its own, so running several at once would only spill their cached rows to disk.
    To avoid deadlock, the ``with`` block must not wait for another fit.
    """
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    with _capacity_condition:
        _capacity_condition.wait_for(
            lambda: not _active_fit_sizes
            or sum(_active_fit_sizes) + n_rows <= max_cached_rows
        )
        _active_fit_sizes.append(n_rows)
    try:
        yield
    finally:
        with _capacity_condition:
            _active_fit_sizes.remove(n_rows)
            _capacity_condition.notify_all()


def _run_synchronously(fit_fn: Callable[[Item], Result], item: Item) -> Future[Result]:
    future = Future()
    try:
        future.set_result(fit_fn(item))
    except Exception as error:
        future.set_exception(error)
    return future


def run_fits(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``fit_fn`` on each item concurrently and return the results in input order.

    If one fit fails, the others finish before its error is raised. Each worker submits to its own scheduler pool, so
    under ``spark.scheduler.mode=FAIR`` a boosting model's many short jobs do not queue behind a forest's long ones.
    """

    def run_in_scheduler_pool(item: Item) -> Result:
        spark.sparkContext.setLocalProperty(
            POOL_PROPERTY, threading.current_thread().name
        )
        return fit_fn(item)

    items = list(items)
    futures = [
        _thread_pool.submit(
            inheritable_thread_target(spark)(run_in_scheduler_pool), item
        )
        for item in items
    ]
    if threading.current_thread().name.startswith(_THREAD_NAME_PREFIX):
        # In a nested call, run unstarted items inline to avoid a deadlock where every worker waits on queued work.
        futures = [
            _run_synchronously(fit_fn, item) if future.cancel() else future
            for future, item in zip(futures, items)
        ]
    try:
        wait(futures)
    finally:
        # Cancel pending fits so that none start after an interrupt.
        for future in futures:
            future.cancel()
    return [future.result() for future in futures]
