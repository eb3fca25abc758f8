"""Concurrent model fits give the same models as fits one after another."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from funnelcake.operators.fitting import fit_concurrently


def test_concurrent_fits_equal_sequential_fits(spark):
    rows = [(float(i), float(i % 7), 2.0 * i - 0.5 * (i % 7) + (i % 3)) for i in range(200)]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(
        spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, y DOUBLE"))
    subsets = [df, df.filter("a < 150"), df.filter("b <> 3")]
    jobs = [(LinearRegression(featuresCol="x", labelCol="y", regParam=r), d) for r in (0.0, 0.1) for d in subsets]
    together = fit_concurrently(jobs, parallelism=4)
    alone = fit_concurrently(jobs, parallelism=1)
    assert len(together) == len(jobs)
    for m1, m2 in zip(together, alone):
        assert list(m1.coefficients) == list(m2.coefficients)
        assert m1.intercept == m2.intercept
