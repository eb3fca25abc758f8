"""Matched controls against a search over all sets of countries, and a planted drop in revenue."""

import datetime as dt
import itertools

import numpy as np
import pytest

from funnelcake.plans.geo_holdout import geo_holdout_lift_query, holdout_lift, matched_weights

FIRST = dt.date(2024, 1, 1)


def by_search(others, own):
    best = None
    for size in range(1, others.shape[1] + 1):
        for chosen in itertools.combinations(range(others.shape[1]), size):
            base = others[:, chosen[-1]]
            weights = np.zeros(others.shape[1])
            if size > 1:
                found = np.linalg.lstsq(others[:, chosen[:-1]] - base[:, None], own - base, rcond=None)[0]
                weights[list(chosen[:-1])] = found
            weights[chosen[-1]] = 1 - weights.sum()
            if (weights >= -1e-12).all():
                error = ((own - others @ weights) ** 2).sum()
                if best is None or error < best[0] - 1e-12:
                    best = error, weights
    return best


@pytest.mark.parametrize("seed", range(20))
def test_weights_are_the_closest_mix(seed):
    dice = np.random.default_rng(seed)
    others = dice.gamma(1, 100, (30, 6)) * (dice.random((30, 6)) < 0.6)
    own = others @ dice.dirichlet(np.ones(6)) * dice.uniform(0.5, 1.5) + dice.normal(0, 20, 30)
    weights = matched_weights(others, own)
    error, expected = by_search(others, own)
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
    assert ((own - others @ weights) ** 2).sum() == pytest.approx(error, rel=1e-9)
    assert np.allclose(weights, expected, atol=1e-6)


def test_equal_countries_share_their_weight():
    column = np.arange(10.0)
    weights = matched_weights(np.column_stack([column, column, column ** 2, column]), column)
    assert np.allclose(weights, [1 / 3, 1 / 3, 0, 1 / 3], atol=1e-6)
    assert np.allclose(matched_weights(np.zeros((5, 4)), np.ones(5)), 0.25)


def weekly_table(spark, drop):
    dice = np.random.default_rng(4)
    common = 1000 + 200 * np.sin(np.arange(40) / 4)
    rows = []
    for at, country in enumerate(["Here", "A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "K"]):
        made = common * (0.8 + 0.05 * at if at else 1) + dice.normal(0, 15, 40)
        if country == "Here":
            made[31:37] -= drop
        rows += [(country, FIRST + dt.timedelta(weeks=w), float(v)) for w, v in enumerate(made)]
    first = spark.createDataFrame([(FIRST,)], "first_week date")
    return spark.createDataFrame(rows, "country string, week date, revenue double"), first


def test_a_planted_drop_is_found_and_its_absence_is_not(spark):
    start = FIRST + dt.timedelta(weeks=31)
    for drop in (300, 0):
        rows = {r["country"]: r for r in holdout_lift(*weekly_table(spark, drop), "Here", start, 6).collect()}
        here = rows["Here"]
        assert here["is_holdout"] and sum(r["is_holdout"] for r in rows.values()) == 1
        assert here["lift"] == pytest.approx(6 * drop, abs=150)
        assert (here["placebo_share"] == pytest.approx(1 / 12)) == (drop > 0)
        shares = {c: np.mean([abs(o["lift"]) / o["pre_error"] >= abs(r["lift"]) / r["pre_error"] for o in rows.values()])
                  for c, r in rows.items()}
        assert {c: r["placebo_share"] for c, r in rows.items()} == {c: pytest.approx(s) for c, s in shares.items()}


def test_lone_country_and_no_earlier_weeks(spark):
    weekly, first = weekly_table(spark, 0)
    lone = holdout_lift(weekly.where("country = 'A'"), first, "Here", FIRST + dt.timedelta(weeks=31)).first()
    assert lone["expected"] is None and lone["placebo_share"] is None and lone["actual"] > 0
    assert all(r["expected"] is None for r in holdout_lift(weekly, first, "Here", FIRST).collect())
    assert holdout_lift(weekly.limit(0), first).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_actual_revenue_equals_sql(spark, request, folder):
    import duckdb
    root = request.getfixturevalue(folder)
    expected = dict(duckdb.sql(f"""
        WITH p AS (
          SELECT min(event_timestamp) AS t, max(ecommerce.purchase_revenue_in_usd) AS revenue,
                 arg_min(geo.country, (event_timestamp, geo.country)) AS country
          FROM '{root}/web_events.parquet' WHERE event_name = 'purchase' AND lower(table_suffix) NOT LIKE '%intraday%'
          GROUP BY brand, user_pseudo_id, coalesce(ecommerce.transaction_id, CAST(event_timestamp AS VARCHAR)))
        SELECT country, coalesce(sum(revenue) FILTER (make_timestamp(t) >= '2024-08-05' AND make_timestamp(t) < '2024-09-16'), 0)
        FROM p WHERE country != '(not set)' GROUP BY country""").fetchall())
    got = {r["country"]: r for r in geo_holdout_lift_query(spark, root).collect()}
    assert {c: r["actual"] for c, r in got.items()} == {c: pytest.approx(v) for c, v in expected.items()}
    assert all(r["pre_error"] > 0 for r in got.values())
