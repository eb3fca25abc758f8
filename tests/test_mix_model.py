"""Carry-over against a plain loop, planted curves found again, and revenue that adds up."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcake.operators.recurrence import carry_over
from funnelcake.operators.response_curves import baseline_terms, fit_response, saturated, scales
from funnelcake.plans import mix_model


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_carry_over_equals_a_loop(spark, partitions):
    dice = random.Random(partitions)
    rows = [(group, day, dice.choice([None, 0.0, 5.0, dice.random()]), dice.choice([0.0, 0.5, 0.9, None]))
            for group in ("a", "b", None) for day in range(400 if group == "a" else 5)]
    dice.shuffle(rows)
    expected, last = {}, {}
    for group, day, value, decay in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        last[group] = (value or 0) + (decay or 0) * last.get(group, 0)
        expected[group, day] = last[group]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        table = spark.createDataFrame(rows, "name string, day int, value double, decay double")
        got = carry_over(table, ["name"], [F.col("day")], "value", "decay", "carried").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # A NULL group is joined back by its struct, which is never NULL.
    assert {(r["name"], r["day"]): pytest.approx(r["carried"]) for r in got} == expected


def made_up_exposure(seed, channels, days=730):
    """Made-up daily exposure of independent channels, each with some pauses."""
    dice = np.random.default_rng(seed)
    exposure = dice.gamma(2, 20 * dice.uniform(0.3, 5, channels), (days, channels)).round()
    for channel in range(channels):
        for start in dice.integers(0, days, 8):
            exposure[start:start + dice.integers(10, 40), channel] = 0
    curves = np.column_stack([dice.uniform(0, 0.8, channels), dice.uniform(0.5, 3, channels),
                              dice.uniform(0.3, 1, channels)])
    return exposure, curves, dice.uniform(50, 800, channels)


@pytest.mark.parametrize("seed, channels", [(1, 3), (2, 6), (3, 10)])
def test_planted_curves_are_found(seed, channels):
    exposure, curves, beta = made_up_exposure(seed, channels)
    days = np.arange(len(exposure))
    baseline = 1500 + 0.8 * days + 300 * np.sin(2 * np.pi * days / 365.25) + 100 * np.cos(2 * np.pi * days / 7)
    planted = saturated(exposure, curves) * beta
    found, size, level = fit_response(exposure, baseline + planted.sum(axis=1), days)
    assert np.allclose((saturated(exposure, found) * size).sum(axis=0), planted.sum(axis=0), rtol=0.02)
    assert np.allclose(level, baseline, rtol=0.02)


def test_scales_are_least_squares_without_negative_ones():
    dice = np.random.default_rng(5)
    response, baseline = dice.random((200, 4)), baseline_terms(np.arange(200))
    total = response @ [3.0, 0.0, -5.0, 2.0] + baseline[:, 0] * 7
    beta, level = scales(response, baseline, total)
    assert (beta >= 0).all() and beta[2] == 0
    best = ((total - response @ beta - baseline @ level) ** 2).sum()
    for channel in range(4):
        for step in (0.05, -0.05):
            moved = beta.copy()
            moved[channel] = max(0, moved[channel] + step)
            left = total - response @ moved
            left -= baseline @ np.linalg.lstsq(baseline, left, rcond=None)[0]
            assert (left ** 2).sum() >= best - 1e-6


def test_planted_contributions_come_back_from_tables(spark):
    exposure, curves, beta = made_up_exposure(11, 3)
    first = dt.date(2022, 1, 1)
    dates = [first + dt.timedelta(days=i) for i in range(len(exposure))]
    planted = saturated(exposure, curves) * beta
    revenue = spark.createDataFrame([("b", d, float(2000 + v)) for d, v in zip(dates, planted.sum(axis=1))],
                                    "brand string, date date, revenue double")
    rows = [("b", d, f"channel {c}", int(exposure[i, c])) for i, d in enumerate(dates) for c in range(3)]
    shown = spark.createDataFrame(rows, "brand string, date date, component string, exposure long")
    mix = mix_model.split_revenue(revenue, shown).cache()
    shares = {r["component"]: r["contribution"] for r in mix_model.channel_shares(mix).collect()}
    for channel in range(3):
        assert shares[f"channel {channel}"] == pytest.approx(planted[:, channel].sum(), rel=0.1)
    error = mix_model.mix_errors(mix).first()
    assert error["normalised_error"] < 0.01 and not error["is_high"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_day_adds_up_to_its_revenue(spark, request, folder):
    root = request.getfixturevalue(folder)
    revenue, exposure = mix_model.daily_exposure(spark.read.parquet(f"{root}/web_events.parquet"))
    revenue = {(r["brand"], r["date"]): r["revenue"] for r in revenue.collect()}
    mix = mix_model.channel_mix_model_query(spark, root).toPandas()
    assert not mix.duplicated(["brand", "date", "component"]).any()
    sums = mix.groupby(["brand", "date"])["contribution"].sum().to_dict()
    assert sums == {day: pytest.approx(value, abs=1e-6) for day, value in revenue.items()}
    assert (mix.loc[mix["component"] != mix_model.REST, "contribution"] >= 0).all()
    channels = mix.dropna(subset=["theta"])
    assert len(channels) == exposure.count()
    assert channels["theta"].between(0, 0.8).all() and channels["alpha"].between(0.5, 3).all()
    assert channels["gamma"].between(0.3, 1).all() and (channels["beta"] >= 0).all()


def test_the_job_overwrites_its_table(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/mix"
    for _ in range(2):
        mix, errors, shares = mix_model.run_channel_mix_model(spark, sf0001, target)
    assert mix.count() == mix.dropDuplicates(["brand", "date", "component"]).count() > 0
    assert errors.count() == mix.select("brand").distinct().count()
    assert shares.where("inflection < 0 OR revenue_share < 0").count() == 0
