import datetime as dt
import random

import numpy as np

from funnelcake.operators.markov import CONVERSION, START, removal_effects, transitions


def _dense_removal_effects(paths):
    """Brute force: for each channel, absorption probability with the channel removed (dense solve)."""
    counts = {}
    for p in paths:
        st = [START] + p + [CONVERSION]
        for a, b in zip(st, st[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    channels = sorted({c for p in paths for c in p})
    states = [START] + channels
    idx = {s: i for i, s in enumerate(states)}
    out_tot = {}
    for (a, _), n in counts.items():
        out_tot[a] = out_tot.get(a, 0) + n
    effects = {}
    for c in channels:
        q = np.zeros((len(states), len(states)))
        r = np.zeros(len(states))
        for (a, b), n in counts.items():
            if a == c:
                continue
            p = n / out_tot[a]
            if b == CONVERSION:
                r[idx[a]] += p
            elif b != c:
                q[idx[a], idx[b]] += p
        keep = [i for i, s in enumerate(states) if s != c]
        x = np.linalg.solve(np.eye(len(keep)) - q[np.ix_(keep, keep)], r[keep])
        effects[c] = 1 - x[keep.index(idx[START])]
    return effects


def test_removal_effects_against_dense_solve(spark):
    rng = random.Random(7)
    paths = [[rng.choice("abcde") for _ in range(rng.randint(1, 6))] for _ in range(60)]
    paths.append(["a", "a", "a"])
    df = spark.createDataFrame([(p,) for p in paths], "path ARRAY<STRING>")
    got = {r.channel: r.removal_effect for r in removal_effects(transitions(df)).collect()}
    want = _dense_removal_effects(paths)
    assert set(got) == set(want)
    for c in want:
        assert abs(got[c] - want[c]) < 1e-9, (c, got[c], want[c])


def test_channel_in_every_path_has_full_effect(spark):
    df = spark.createDataFrame([(["x", "y"],), (["y"],), (["z", "y", "y"],)], "path ARRAY<STRING>")
    got = {r.channel: r.removal_effect for r in removal_effects(transitions(df)).collect()}
    assert abs(got["y"] - 1.0) < 1e-12 and 0 <= got["x"] <= 1
