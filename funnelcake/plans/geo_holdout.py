"""Geo hold-out test: revenue that ads caused, from a country where they were switched off for some weeks.

A country without ads is compared with a mix of the other countries that moved as it did before.  Every country is put
through the same comparison as if it had been held out, which shows how large a difference chance alone makes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.plans.event_sources import daily_shards
from funnelcake.sources.tables import Tables

HOLDOUT, START, WEEKS = "Australia", "2024-08-05", 6
LEAST_ERROR = 0.01


def matched_weights(others: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``others``, none negative and 1 in total, whose sum is closest to ``own``.

    Of several equally close mixes it is the one with the least sum of squared weights.  An active set of countries
    grows by the one that would help most and drops those whose weight would turn negative.
    """
    size = others.shape[1]
    gram, wanted = others.T @ others, others.T @ own
    scale = max(np.trace(gram) / size, 1e-12)
    gram, wanted = gram / scale + 1e-10 * np.eye(size), wanted / scale
    used = np.zeros(size, bool)
    used[np.argmin(np.diag(gram) - 2 * wanted)] = True
    weights = used.astype(float)
    for _ in range(50 * size):
        free = np.flatnonzero(used)
        system = np.block([[gram[np.ix_(free, free)], np.ones((len(free), 1))], [np.ones((1, len(free))), 0]])
        best = np.zeros(size)
        best[free] = np.linalg.solve(system, np.append(wanted[free], 1))[:-1]
        if (best[free] >= 0).all():
            weights = best
            slope = gram @ weights - wanted
            level = slope[free].min()
            help_most = np.where(used, np.inf, slope).argmin()
            if used.all() or slope[help_most] >= level - 1e-12:
                break
            used[help_most] = True
        else:
            falling = free[best[free] < 0]
            steps = weights[falling] / (weights[falling] - best[falling])
            weights = weights + steps.min() * (best - weights)
            used[falling[steps.argmin()]] = False
            weights[~used] = 0
    # Without the small term that kept the system solvable: the closest mix of the countries found, of least length.
    free = np.flatnonzero(used)
    even = np.full(len(free), 1 / len(free))
    shifts = np.linalg.svd(np.ones((1, len(free))))[2][1:].T
    moved = np.linalg.lstsq(others[:, free] @ shifts, own - others[:, free] @ even, rcond=1e-9)[0]
    exact = even + shifts @ moved
    if (exact >= -1e-12).all():
        weights[free] = np.maximum(exact, 0)
    return weights


def weekly_revenue(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """USD revenue of all brands per ``country`` and ``week`` (its Monday) with purchases; and the first event's week.

    A purchase is counted once per brand and device, in the country of its earliest event.
    """
    daily = daily_shards(events)
    week = lambda time: F.to_date(F.date_trunc("week", F.timestamp_micros(time)))
    place = F.struct("event_timestamp", F.col("geo.country").isNull().alias("unknown"), "geo.country")
    purchases = (daily.where("event_name = 'purchase'")
                 .groupBy("brand", "user_pseudo_id", F.coalesce("ecommerce.transaction_id",
                                                                F.col("event_timestamp").cast("string")).alias("id"))
                 .agg(F.min(place).alias("first"), F.max("ecommerce.purchase_revenue_in_usd").alias("revenue")))
    sums = (purchases.where("first.country != '(not set)'")
            .groupBy("first.country", week("first.event_timestamp").alias("week"))
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    return sums, daily.agg(week(F.min("event_timestamp")).alias("first_week"))


def holdout_lift(weekly: DataFrame, first_week: DataFrame, holdout: str = HOLDOUT, start: str | dt.date = START,
                 weeks: int = WEEKS) -> DataFrame:
    """One row per country of ``weekly``: revenue of its control and its own in the test weeks, and how rare the gap is.

    ``start`` is a Monday.  The controls are matched on all weeks from the first one to ``start``; weeks without a row
    count as 0.  The held-out country is in no control.  ``expected`` and all that follows from it are NULL where no
    other country or no earlier week is there to match.  ``placebo_share`` tells how many countries have a gap at least as large against their
    error before the test.  Countries matched almost exactly have no error to compare with, and so no share.

    All weeks of all countries form one small row that each country's comparison reads.
    """
    number = F.floor(F.datediff("week", "first_week") / 7).cast("int")
    before = F.floor(F.datediff(F.lit(str(start)).cast("date"), "first_week") / 7).cast("int")
    series = (weekly.join(F.broadcast(first_week)).select("country", number.alias("number"), before.alias("before"), "revenue")
              .groupBy("country", "before").agg(F.collect_list(F.struct("number", "revenue")).alias("weeks")))
    everything = series.agg(F.array_sort(F.collect_list(F.struct("country", "weeks"))).alias("all"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                before = max(row["before"], 0)
                names = [other["country"] for other in row["all"]]
                table = np.zeros((before + weeks, len(names)))
                for column, other in enumerate(row["all"]):
                    for week in other["weeks"]:
                        if 0 <= week["number"] < before + weeks:
                            table[week["number"], column] += week["revenue"]
                own = table[:, names.index(row["country"])]
                others = table[:, [name not in (row["country"], holdout) for name in names]]
                error = expected = None
                if before and others.shape[1]:
                    control = others @ matched_weights(others[:before], own[:before])
                    error = float(np.sqrt(np.mean((control - own)[:before] ** 2)))
                    expected = float(control[before:].sum())
                rows.append({"country": row["country"], "pre_error": error, "expected": expected,
                             "actual": float(own[before:].sum())})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("country", pa.string()), *((name, pa.float64()) for name in ("pre_error", "expected", "actual"))])
    compared = (series.select("country", "before").join(F.broadcast(everything))
                .mapInArrow(compare, "country string, pre_error double, expected double, actual double")
                .withColumn("lift", F.col("expected") - F.col("actual"))
                .withColumn("rarity", F.when(F.col("pre_error") >= LEAST_ERROR, F.abs("lift") / F.col("pre_error"))))
    # There are no more rows than countries, so one window over all of them is small.
    rarer = Window.partitionBy(F.col("rarity").isNull()).orderBy(F.desc("rarity"))
    return compared.select("country", (F.col("country") == holdout).alias("is_holdout"), "pre_error", "expected", "actual",
                           "lift", F.when(F.col("rarity").isNotNull(), F.cume_dist().over(rarer)).alias("placebo_share"))


def geo_holdout_lift(events: DataFrame, holdout: str = HOLDOUT, start: str | dt.date = START,
                     weeks: int = WEEKS) -> DataFrame:
    """The whole test on the event export, with all countries as placebos."""
    return holdout_lift(*weekly_revenue(events), holdout, start, weeks)


def geo_holdout_lift_query(spark: SparkSession, root: str) -> DataFrame:
    return geo_holdout_lift(Tables(spark, root).web_events)
