"""Groups of spelling variants against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from funnelcake.operators.components import connected_components
from funnelcake.operators.edit_distance import close_texts
from funnelcake.plans.source_variants import source_variants, source_variants_query


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def groups_of(nodes, linked):
    group = {node: node for node in nodes}
    for a, b in itertools.combinations(sorted(nodes), 2):
        if group[a] != group[b] and linked(a, b):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {node: new if g == old else g for node, g in group.items()}
    return group


@pytest.mark.parametrize("max_edits, letters, longest, number", [(1, "ab", 7, 60), (1, "abcdé", 9, 150), (2, "abc", 11, 80),
                                                               (3, "abcd", 12, 40), (0, "ab", 5, 30)])
def test_groups_equal_those_of_all_pairs(spark, max_edits, letters, longest, number):
    dice = random.Random(max_edits + number)
    words = {"".join(dice.choice(letters) for _ in range(dice.randint(longest // 2, longest))) for _ in range(number)}
    links = close_texts(spark.createDataFrame([(w,) for w in words], "word string"), "word", max_edits)
    assert all(0 < edits(r["left"], r["right"]) <= max_edits for r in links.collect())
    found = {r["node"]: r["component"] for r in connected_components(links, "left", "right").collect()}
    assert {w: found.get(w, w) for w in words} == groups_of(words, lambda a, b: edits(a, b) <= max_edits)


def test_a_crowded_pattern_gives_one_link_per_text(spark):
    words = [f"campaign{chr(code)}" for code in range(0x4E00, 0x4E00 + 3000)]
    links = close_texts(spark.createDataFrame([(w,) for w in words], "word string"), "word", 1)
    assert links.count() < 2 * len(words)


# Made-up sources with odd spellings.
SOURCES = {"google": 90, "Google": 20, " GOOGLE ": 1, "gogle": 2, "googel": 1, "facebook": 50, "face-book": 50, "facebok": 1,
           "bing": 9, "ping": 8, "": 3, "(—)": 1, "x" * 2000: 1, "x" * 1999 + "y": 4, "Яндекс": 2, "яндекс.": 1, "a1b2c": 1,
           "a1b2c3": 1, "a1b2c34": 1}


def test_names_and_counts(spark):
    rows = source_variants(spark.createDataFrame([*SOURCES.items(), (None, 7)], "source string, events long")).collect()
    form = {s: re.sub(r"[\W_]", "", s.lower()) for s in SOURCES}
    linked = lambda a, b: form[a] == form[b] or (min(len(form[a]), len(form[b])) >= 5 and edits(form[a], form[b]) <= 1)
    groups = groups_of(SOURCES, linked)
    assert {r["source"]: r["form"] for r in rows} == form
    for row in rows:
        members = [s for s in SOURCES if groups[s] == groups[row["source"]]]
        first = min(members, key=lambda s: (-SOURCES[s], s.encode()))
        assert (row["canonical"], row["variants"], row["events"]) == (first.lower(), len(members), SOURCES[row["source"]])
    assert len(rows) == len(SOURCES)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_source_of_the_events_is_there(spark, request, folder):
    from funnelcake.plans.event_sources import session_sources_query
    root = request.getfixturevalue(folder)
    counts = session_sources_query(spark, root).where("session_source IS NOT NULL").groupBy("session_source").count()
    rows = source_variants_query(spark, root).collect()
    assert {r["source"]: r["events"] for r in rows} == {r[0]: r[1] for r in counts.collect()}
    assert source_variants(spark.createDataFrame([], "source string, events long")).count() == 0
