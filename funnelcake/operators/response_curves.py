"""Fit how daily exposure to several channels adds to a daily total that has a trend and seasons of its own.

A channel's exposure carries over to later days (``carried[t] = exposure[t] + theta * carried[t - 1]``) and saturates
(``carried**alpha / (carried**alpha + g**alpha)`` with ``g = gamma * max(carried)``); ``beta`` scales it to the total.
For given curves, the channels' scales and the baseline are a least-squares fit.  So only the curves are searched: each
channel in turn takes the best of a grid while the others stay, then Gauss-Newton steps refine all of them together.
"""

from __future__ import annotations

import itertools

import numpy as np

LOWEST, HIGHEST = np.array([0.0, 0.5, 0.3]), np.array([0.8, 3.0, 1.0])      # theta, alpha, gamma
GRID = np.array(list(itertools.product(np.linspace(0, 0.8, 9), [0.5, 0.8, 1.2, 1.7, 2.3, 3], [0.3, 0.45, 0.6, 0.8, 1])))
STARTS = np.array([[0.2, 1.0, 0.5], [0.5, 2.0, 0.5], [0.7, 1.5, 0.8]])
HELD_OUT = 0.2


def carry_over(exposure: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Carried exposure of all columns, each with its own ``theta``."""
    carried = np.zeros_like(exposure, dtype=float)
    last = np.zeros(exposure.shape[1])
    for day, today in enumerate(exposure):
        last = carried[day] = today + theta * last
    return carried


def saturated(exposure: np.ndarray, curves: np.ndarray) -> np.ndarray:
    """The response of each column to its curve (theta, alpha, gamma), between 0 and 1."""
    carried = carry_over(exposure, curves[:, 0])
    most = carried.max(axis=0, initial=0)
    share = carried / np.where(most > 0, most, 1)
    raised = share ** curves[:, 1]
    return raised / (raised + curves[:, 2] ** curves[:, 1])


def baseline_terms(days: np.ndarray) -> np.ndarray:
    """A constant, a line, weekly and yearly waves; as many yearly ones as the span of ``days`` can tell apart."""
    waves = [(7, k) for k in (1, 2, 3)] + [(365.25, k) for k in range(1, 1 + min(3, len(days) // 180))]
    angles = [2 * np.pi * k * days / period for period, k in waves]
    line = (days - days.mean()) / max(np.ptp(days), 1)
    return np.column_stack([np.ones(len(days)), line, *(f(angle) for angle in angles for f in (np.sin, np.cos))])


def scales(response: np.ndarray, baseline: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares scales of the channels, none below zero, and the coefficients of the baseline.

    A slight ridge decides between terms that say the same.
    """
    used = response.any(axis=0)
    while True:
        terms = np.column_stack([baseline, response[:, used]])
        gram = terms.T @ terms
        found = np.linalg.solve(gram + 1e-9 * max(np.trace(gram), 1) * np.eye(len(gram)), terms.T @ total)
        channels = found[baseline.shape[1]:]
        if (channels >= 0).all():
            beta = np.zeros(len(used))
            beta[used] = channels
            return beta, found[:baseline.shape[1]]
        used[np.flatnonzero(used)[channels.argmin()]] = False


def _best_of_grid(exposure: np.ndarray, baseline: np.ndarray, total: np.ndarray, curves: np.ndarray, rows: slice,
                  sweeps: int) -> np.ndarray:
    candidates = [saturated(np.repeat(column[:, None], len(GRID), 1), GRID)[rows] for column in exposure.T]
    curves, response = curves.copy(), saturated(exposure, curves)[rows]
    for _ in range(sweeps):
        before = curves.copy()
        for channel, options in enumerate(candidates):
            beta, _ = scales(np.delete(response, channel, 1), baseline[rows], total[rows])
            others = np.column_stack([baseline[rows], np.delete(response, channel, 1)[:, beta > 0]])
            basis = np.linalg.qr(others)[0]
            away = lambda values: values - basis @ (basis.T @ values)
            rest, options_away = away(total[rows]), away(options)
            size = (options_away ** 2).sum(axis=0)
            gain = np.where(size > 1e-9, np.maximum(rest @ options_away, 0) / np.sqrt(np.maximum(size, 1e-9)), 0)
            best = gain.argmax()
            if gain[best] > 0:
                curves[channel], response[:, channel] = GRID[best], options[:, best]
        if (before == curves).all():
            break
    return curves


def _refined(exposure: np.ndarray, baseline: np.ndarray, total: np.ndarray, curves: np.ndarray, rows: slice,
             steps: int) -> np.ndarray:
    def residual(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        response = saturated(exposure, values)[rows]
        beta, level = scales(response, baseline[rows], total[rows])
        return total[rows] - response @ beta - baseline[rows] @ level, response, beta

    (rest, response, beta), damping = residual(curves), 1e-3
    for _ in range(steps):
        slopes = []
        for parameter in range(3):
            moved = curves.copy()
            step = np.where(curves[:, parameter] + 1e-5 > HIGHEST[parameter], -1e-5, 1e-5)
            moved[:, parameter] += step
            slopes.append((saturated(exposure, moved)[rows] - response) / step * beta)
        slopes = np.stack(slopes, axis=2).reshape(len(rest), -1)
        basis = np.linalg.qr(np.column_stack([baseline[rows], response[:, beta > 0]]))[0]
        slopes -= basis @ (basis.T @ slopes)            # what scales and baseline can't make up for
        gram = slopes.T @ slopes
        weight = np.diag(gram) + 1e-9 * max(np.trace(gram), 1e-9)
        error = rest @ rest
        for _ in range(8):
            step = np.linalg.solve(gram + damping * np.diag(weight), slopes.T @ rest).reshape(curves.shape)
            tried = np.clip(curves + step, LOWEST, HIGHEST)
            found = residual(tried)
            if found[0] @ found[0] < error:
                break
            damping *= 4
        else:
            return curves
        curves, (rest, response, beta), damping = tried, found, damping / 5
        if error - rest @ rest <= 1e-7 * error:
            break
    return curves


def fit_response(exposure: np.ndarray, total: np.ndarray, days: np.ndarray, sweeps: int = 12,
                 steps: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Curves (theta, alpha, gamma per channel), scales ``beta`` and the baseline of each day, never negative.

    ``exposure`` has a row per day and a column per channel, ``days`` are day numbers.  Curves are fitted to the
    earlier days from several starts; those with the least error on the last fifth of the days are taken.  Scales and
    baseline are then fitted to all days.
    """
    baseline = baseline_terms(days.astype(float))
    earlier = slice(0, max(1, round(len(days) * (1 - HELD_OUT))))
    later = slice(earlier.stop, len(days))
    unit = max(np.abs(total).max(initial=0), 1e-9)
    scaled, best, least = total / unit, np.tile(STARTS[0], (exposure.shape[1], 1)), np.inf
    for start in STARTS if exposure.any() and len(days) > 4 * baseline.shape[1] else []:
        curves = np.tile(start, (exposure.shape[1], 1))
        curves = _best_of_grid(exposure, baseline, scaled, curves, earlier, sweeps)
        curves = _refined(exposure, baseline, scaled, curves, earlier, steps)
        response = saturated(exposure, curves)
        beta, level = scales(response[earlier], baseline[earlier], scaled[earlier])
        error = ((scaled - response @ beta - baseline @ level)[later] ** 2).sum()
        if error < least:
            best, least = curves, error
    beta, level = scales(saturated(exposure, best), baseline, scaled)
    return best, beta * unit, np.maximum(baseline @ level, 0) * unit
