"""Run test jobs concurrently, since Spark scheduling overhead dominates on small inputs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def started(
    spark: SparkSession, cases: Iterable[Hashable], run: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``run(session, case)`` with a new session per case and yield the futures by case."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run, spark.newSession(), case) for case in cases}
        pool.shutdown(cancel_futures=True)
