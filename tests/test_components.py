import random

from funnelcake.operators.components import connected_components
from funnelcake.plans.identities import device_identities


def test_components_match_a_plain_search(spark):
    draw = random.Random(4)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(n, n + 1) for n in range(400, 460)]
    roots = {}
    for node in {n for pair in pairs for n in pair}:
        roots[node] = node
    for _ in pairs:
        for a, b in pairs:
            roots[a] = roots[b] = min(roots[a], roots[b])
    found = connected_components(spark.createDataFrame([*pairs, (None, 5)], "a long, b long"), "a", "b")
    expected = {n: r for n, r in roots.items() if any(n in p and p[0] != p[1] for p in pairs)}
    assert {r.node: r.component for r in found.collect()} == expected


def test_devices_chain_over_logins_and_addresses(spark):
    # Made-up devices: b and a share a login, b and c an address; d's login equals that address and links nothing.
    events = spark.createDataFrame([("b", "u1"), ("a", "u1"), ("d", "h1"), ("e", None)],
                                   "user_pseudo_id string, user_id string")
    emails = spark.createDataFrame([("b", "h1"), ("c", "h1"), ("c", "h1"), ("f", None)],
                                   "user_pseudo_id string, email_hash string")
    rows = {r.user_pseudo_id: (r.person_id, r.devices) for r in device_identities(events, emails).collect()}
    assert rows == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}
