"""Fitting several independent models as concurrent Spark jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


def fit_concurrently(jobs: list[tuple[object, DataFrame]], parallelism: int = 4) -> list:
    """Fit each ``(estimator, data)`` pair, up to ``parallelism`` at a time; models in input order.

    Each fit is a series of Spark jobs; submitting a few fits from separate
    driver threads (as Spark ML's tuning classes do) lets the scheduler run
    their jobs side by side instead of leaving executors idle between the
    small jobs of one fit.  The models are the same as fitted one by one.
    """
    workers = max(1, min(parallelism, len(jobs)))
    if workers == 1:
        return [estimator.fit(data) for estimator, data in jobs]
    fit = inheritable_thread_target(jobs[0][1].sparkSession)(lambda job: job[0].fit(job[1]))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fit, jobs))
