import random
from collections import defaultdict
from itertools import combinations

import pytest

from funnelcake.operators.sequences import frequent_sequences
from funnelcake.plans import touch_sequences

SCHEMA = "items ARRAY<STRING>, value DOUBLE"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_touch_sequences_match_sql(spark, data_dir, matches_sql, folder):
    root = str(data_dir / folder)
    matches_sql(touch_sequences.touch_sequences_query(spark, root), root, touch_sequences.TOUCH_SEQUENCES_SQL)


@pytest.mark.parametrize("min_support", [0.001, 0.07, 0.3])
def test_sequences_equal_all_choices_of_places(spark, min_support):
    draw = random.Random(3)
    lists = [(draw.choices(["a", "b", "c", "B", ""], k=draw.randrange(8)), float(draw.randrange(9))) for _ in range(100)]
    held = defaultdict(list)
    for items, value in lists:
        for sequence in {chosen for size in range(1, 9) for chosen in combinations(items, size)}:
            held[sequence].append(value)
    expected = {sequence: (len(values), len(values) / 100, sum(values)) for sequence, values in held.items()
                if len(values) >= 2 and len(values) / 100 >= min_support}
    found = frequent_sequences(spark.createDataFrame(lists, SCHEMA), "items", "value", min_support).collect()
    assert len(found) == len(expected)
    assert {tuple(row.sequence): (row.lists, row.support, row.value) for row in found} == expected


def test_no_lists_hold_no_sequence(spark):
    assert frequent_sequences(spark.createDataFrame([], SCHEMA), "items", "value", 0.5).count() == 0
