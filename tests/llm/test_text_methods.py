"""Inner steps of the text operators against plain versions."""

import math
import random
import re

import numpy as np
import pytest

from funnelcake.llm import language, private_data, toxicity


def digits_of(text):
    return [int(sign) for sign in text if sign.isdigit()]


def passes_luhn(text):
    doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits_of(text)))]
    return 13 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits_of(found)) <= 15),
]


@pytest.mark.parametrize("signs", ["ab.@-%+ ", "0123456789", "0123456789 -", "012..", "0123456789+ ().-", "a1@.+ \n\té٣"])
def test_plain_spans_equal_whole_patterns(signs):
    """Random signs, so that any address or number in them is made up for the test."""
    draw = random.Random(signs)
    kinds = set()
    for _ in range(4000):
        text = "".join(draw.choices(signs, k=draw.randrange(45)))
        expected = [(kind, *match.span()) for kind, pattern, holds in PLAIN
                    for match in re.finditer(pattern, text) if holds(match.group())]
        assert private_data.plain_spans(text) == expected, text
        kinds |= {kind for kind, *_ in expected}
    assert kinds


@pytest.fixture()
def layer():
    draw = np.random.default_rng(5)
    size = 3 * language.UNITS
    return language.Direction(draw.normal(0, 0.5, (size, 256)).astype(np.float32),
                              draw.normal(0, 0.5, (size, language.UNITS)).astype(np.float32))


def test_fast_states_equal_the_traced_ones(layer):
    windows = np.random.default_rng(6).integers(0, 256, (30, 17), np.uint8)
    assert np.allclose(layer.states(windows), layer.traced_states(windows, []), atol=1e-5)


def test_gradients_equal_small_changes_of_the_loss(layer):
    draw = np.random.default_rng(7)
    windows = draw.integers(0, 4, (6, 5), np.uint8)
    outer = draw.normal(size=(6, language.UNITS, 5))
    trace = []
    layer.traced_states(windows, trace)
    loss = lambda: (layer.traced_states(windows, []) * outer).sum()
    for weights, gradients in zip((layer.by_byte[:, :4], layer.recurrent), layer.gradients(windows, trace, outer)):
        for place in np.ndindex(weights.shape):
            before = weights[place]
            weights[place] = before + 0.005
            above = loss()
            weights[place] = before - 0.005
            below = loss()
            weights[place] = before
            assert math.isclose((above - below) / 0.01, gradients[place], rel_tol=0.02, abs_tol=0.01), place


def test_features_of_a_text():
    """A made-up insult: one strong word in disguise near "you", one weak word further off."""
    traits = toxicity.WordTraits({"idio": toxicity.STRONG, "silly": toxicity.WEAK})
    found = dict(zip(toxicity.FEATURES, toxicity.text_features("You are an 1d1ot, STOP! Silly question?", traits)))
    rates = {name: 1 / 7 for name in found if name not in ("most_in_a_row", "size")}
    assert found == pytest.approx(rates | {"most_in_a_row": 2, "size": math.log(7)})
    assert set(toxicity.text_features(" \n", traits)) == {0.0}


def test_nearness_and_density_equal_a_plain_search():
    draw = random.Random(8)
    traits = toxicity.WordTraits({"idiot": toxicity.STRONG})
    for _ in range(200):
        words = draw.choices(["idiot", "you", "tree"], [1, 1, draw.randrange(1, 30)], k=draw.randrange(1, 300))
        hits = [place for place, word in enumerate(words) if word == "idiot"]
        near = sum("you" in words[max(place - 4, 0):place + 5] for place in hits)
        densest = max(words[start:start + 50].count("idiot") for start in range(0, len(words), 50))
        found = dict(zip(toxicity.FEATURES, toxicity.text_features(" ".join(words), traits)))
        assert (found["near_person"], found["most_in_a_row"]) == pytest.approx((near / len(words), densest))
