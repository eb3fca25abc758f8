"""Weekly gift revenue of many series, each split into a trend, a yearly season and the rest.

The trend is a local straight-line fit to the revenue without its season, the season a mean over the years of the
revenue without its trend.  Both are linear in the revenue and alike for all series of the same weeks, so the two rules
are solved together once, as one table of weights; each series then takes a single weighted sum per week.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.plans.rfm import clean_country
from funnelcake.sources.tables import Tables

YEAR = 52
NEAREST = 101


def trend_weights(weeks: int, nearest: int = NEAREST) -> np.ndarray:
    """Row t holds the weights whose sum over all weeks is the local line's value at week t."""
    weights = np.zeros((weeks, weeks))
    for week in range(weeks):
        first = min(max(week - nearest // 2, 0), max(weeks - nearest, 0))
        near = np.arange(first, min(first + nearest, weeks))
        away = near - week
        share = (1 - (np.abs(away) / np.abs(away).max()) ** 3) ** 3
        line = np.column_stack([np.ones(len(near)), away])
        weights[week, near] = np.linalg.solve(line.T @ (line * share[:, None]), (line * share[:, None]).T)[0]
    return weights


def season_weights(weeks: int, year: int = YEAR) -> np.ndarray:
    """Row t holds the weights of the mean over week t's place in the year, less the mean of all such means."""
    place = np.arange(weeks) % year
    means = (place[:, None] == place) / np.bincount(place)[place][:, None]
    return means - means[:year].mean(axis=0)


def split_weights(weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the revenue that give trend and season such that each is right for the other."""
    trend, season = trend_weights(weeks), season_weights(weeks)
    one = np.eye(weeks)
    season = np.linalg.solve(one - season @ trend, season @ (one - trend))
    return trend @ (one - season), season


def weekly_series(gifts: DataFrame) -> DataFrame:
    """``channel``, ``country``, ``first_week`` and ``revenue``, an array with a sum for every whole week of the table.

    Weeks begin on Monday and lie wholly between the first and the last gift of all.  Gifts with the same id count once.
    """
    once = gifts.dropDuplicates(["gift_id"]).select(
        "channel", clean_country(F.col("nc")).alias("country"), "dot", F.coalesce("aud_revenue", F.lit(0.0)).alias("revenue"))
    span = gifts.agg(F.date_add(F.next_day(F.date_sub(F.min("dot"), 1), "Monday"), 0).alias("first_week"),
                     F.date_sub(F.next_day(F.date_add(F.max("dot"), 1), "Monday"), 7).alias("end"))
    number = F.floor(F.datediff("dot", "first_week") / 7).cast("int")
    sums = (once.join(F.broadcast(span)).where("dot >= first_week AND dot < end")
            .groupBy("channel", "country", "first_week", F.floor(F.datediff("end", "first_week") / 7).cast("int").alias("weeks"),
                     number.alias("number")).agg(F.sum("revenue").alias("revenue")))
    found = F.map_from_entries(F.collect_list(F.struct("number", "revenue")))
    return (sums.groupBy("channel", "country", "first_week", "weeks").agg(found.alias("found"))
            .select("channel", "country", "first_week", F.transform(
                F.sequence(F.lit(0), F.col("weeks") - 1),
                lambda week: F.coalesce(F.try_element_at("found", week), F.lit(0.0))).alias("revenue")))


def split_series(series: DataFrame) -> DataFrame:
    """One row per series and week: ``revenue`` = ``trend`` + ``season`` + ``rest``; none for less than two years."""
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trends, seasons = [], []
            for revenue in batch.column("revenue").to_pylist():
                weeks = len(revenue)
                if weeks not in known:
                    known[weeks] = split_weights(weeks)
                trend, season = known[weeks]
                trends.append(trend @ revenue)
                seasons.append(season @ revenue)
            yield (batch.append_column("trend", pa.array(trends, pa.list_(pa.float64())))
                   .append_column("season", pa.array(seasons, pa.list_(pa.float64()))))

    schema = "channel string, country string, first_week date, revenue array<double>, trend array<double>, season array<double>"
    weeks = series.where(F.size("revenue") >= 2 * YEAR).mapInArrow(split, schema)
    return (weeks.select("channel", "country", "first_week",
                         F.posexplode(F.arrays_zip("revenue", "trend", "season")).alias("week", "part"))
            .select("channel", "country", F.date_add("first_week", F.col("week") * 7).alias("week"), "part.revenue",
                    "part.trend", "part.season",
                    (F.col("part.revenue") - F.col("part.trend") - F.col("part.season")).alias("rest")))


def gift_seasons(gifts: DataFrame) -> DataFrame:
    """Trend, season and rest of weekly revenue for every channel and country."""
    return split_series(weekly_series(gifts))


def gift_seasons_query(spark: SparkSession, root: str) -> DataFrame:
    return gift_seasons(Tables(spark, root).gifts)
