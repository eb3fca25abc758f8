"""Seasons against repeated smoothing, and donor survival against plain SQL and a plain loop."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcake.plans.donor_value import DONOR_LIFETIME_VALUE_SQL, donor_lifetime_value, donor_lifetime_value_query
from funnelcake.plans.gift_seasons import gift_seasons, gift_seasons_query, weekly_series


def by_turns(revenue):
    """Fit the trend, then the season, again and again until nothing changes."""
    weeks, season = len(revenue), np.zeros(len(revenue))
    for _ in range(200):
        trend = np.empty(weeks)
        for week in range(weeks):
            near = np.argsort(np.abs(np.arange(weeks) - week), kind="stable")[:101]
            away = np.abs(near - week)
            share = (1 - (away / away.max()) ** 3) ** 1.5          # polyfit squares its weights
            trend[week] = np.polyval(np.polyfit(near, (revenue - season)[near], 1, w=share), week)
        means = np.array([(revenue - trend)[place::52].mean() for place in range(52)])
        before, season = season, (means - means.mean())[np.arange(weeks) % 52]
        if np.abs(before - season).max() < 1e-9 * np.abs(revenue).max():
            break
    return trend, season


@pytest.mark.parametrize("weeks", [104, 131, 209])
def test_trend_and_season_agree_with_repeated_smoothing(spark, weeks):
    dice = np.random.default_rng(weeks)
    revenue = 500 + 2 * np.arange(weeks) + 90 * np.sin(np.arange(weeks) / 52 * 2 * np.pi) + dice.gamma(1, 60, weeks)
    monday = dt.date(2021, 1, 4)
    rows = [(i, float(v), monday + dt.timedelta(weeks=i, days=int(dice.integers(0, 7)))) for i, v in enumerate(revenue)]
    rows += [(-1, None, monday), (-2, 0.0, monday + dt.timedelta(days=7 * weeks - 1)), (0, rows[0][1], rows[0][2])]
    gifts = spark.createDataFrame(rows, "gift_id long, aud_revenue double, dot date").selectExpr(
        "*", "'post' AS channel", "'United Kingdom (UK)' AS nc")
    got = gift_seasons(gifts).orderBy("week").toPandas()
    trend, season = by_turns(revenue)
    assert list(got["week"]) == [monday + dt.timedelta(weeks=i) for i in range(weeks)]
    assert set(got["country"]) == {"United Kingdom"}
    assert np.allclose(got["revenue"], revenue)
    assert np.allclose(got["trend"], trend, rtol=1e-6) and np.allclose(got["season"], season, atol=1e-4)
    assert np.allclose(got["trend"] + got["season"] + got["rest"], revenue)


def test_less_than_two_years_give_no_rows(spark):
    rows = [(i, 5.0, dt.date(2021, 1, 4) + dt.timedelta(days=i), "a", None) for i in range(7 * 104 - 1)]
    gifts = spark.createDataFrame(rows, "gift_id long, aud_revenue double, dot date, channel string, nc string")
    assert gift_seasons(gifts).count() == 0
    assert gift_seasons(gifts.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weekly_sums_equal_sql(spark, request, folder):
    import duckdb
    root = request.getfixturevalue(folder)
    expected = duckdb.sql(f"""
        WITH g AS (SELECT DISTINCT ON (gift_id) * FROM '{root}/gifts.parquet'),
        s AS (SELECT min(dot) AS a, max(dot) AS b FROM g)
        SELECT count(DISTINCT (channel, replace(replace(coalesce(nc, '?'), ' (UK)', ''), ' (US)', ''))), sum(aud_revenue)
        FROM g, s WHERE date_trunc('week', dot) >= a AND date_trunc('week', dot) + INTERVAL 6 DAY <= b""").fetchall()[0]
    series = weekly_series(spark.read.parquet(f"{root}/gifts.parquet"))
    total = series.select(F.explode("revenue").alias("revenue")).agg(F.sum("revenue")).first()[0]
    assert (series.count(), total) == (expected[0], pytest.approx(expected[1]))
    split = gift_seasons_query(spark, root)
    assert split.count() == series.count() * len(series.first()["revenue"])
    assert split.where("abs(revenue - trend - season - rest) > 1e-6").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_lifetime_value_equals_sql(spark, request, matches_sql, folder):
    root = request.getfixturevalue(folder)
    matches_sql(donor_lifetime_value_query(spark, root), root, DONOR_LIFETIME_VALUE_SQL)


def test_survival_is_the_plain_kaplan_meier_estimate(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    # Donor a stays, b stops after its first gift, c pauses for too long and comes back, d has only just begun.
    given = {"a": range(0, 900, 50), "b": [10], "c": [0, 100, 700], "d": [880], "e": [0, 365, 730]}
    rows = [(i, donor, 10.0, day(n), "web") for i, (donor, n) in enumerate((d, n) for d in given for n in given[d])]
    gifts = spark.createDataFrame(rows, "gift_id long, donor_id string, aud_revenue double, dot date, channel string")
    got = donor_lifetime_value(gifts, day(899)).orderBy("month").collect()
    left, survival = {"a": 899 // 30, "b": 365 // 30, "c": 465 // 30, "e": 899 // 30}, 1.0
    lapses = {"b": 365 // 30, "c": 465 // 30}
    assert len(got) == 30
    for row in got:
        at_risk = [d for d in left if row["month"] <= left[d]]
        survival *= 1 - sum(lapses.get(d) == row["month"] for d in at_risk) / len(at_risk)
        assert (row["at_risk"], row["survival"]) == (len(at_risk), pytest.approx(survival))
    assert donor_lifetime_value(gifts.limit(0)).count() == 0
