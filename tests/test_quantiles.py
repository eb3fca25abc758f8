import random

from pyspark.sql import functions as F

from funnelcake.operators.quantiles import exact_quantiles, grouped_quantiles, running_total

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_running_total_restarts_per_group(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("b", 1, 5), ("a", 3, 1), ("b", 4, 1)],
                               "g STRING, o INT, w INT").repartition(3)
    got = sorted(tuple(r) for r in running_total(df, ["g"], [F.col("o")], "w", "t").select("g", "o", "t").collect())
    assert got == [("a", 1, 2), ("a", 2, 5), ("a", 3, 6), ("b", 1, 5), ("b", 4, 6)]


def test_matches_spark_percentile_with_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 1, 1, 2, 5, 9]), rng.random() * 100 if rng.random() > 0.1 else None,
             3 if i == 0 else None, float(i))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "few BIGINT, many DOUBLE, single INT, seq DOUBLE").repartition(7)
    cols = {"few": "few", "many": "many", "single": "single", "seq": "seq"}
    got = exact_quantiles(df, cols, PROBS).collect()[0]
    want = df.agg(*[F.percentile(c, PROBS).alias(c) for c in cols]).collect()[0]
    for c in cols:
        assert len(got[c]) == len(PROBS)
        for a, b in zip(got[c], want[c]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (c, got[c], want[c])


def test_quantiles_of_groups_match_spark_percentile(spark):
    rng = random.Random(8)
    df = spark.createDataFrame([(rng.choice("aaab"), rng.choice([None, 1.0, 2.0, rng.random() * 9])) for _ in range(900)]
                               + [("none", None)], "g STRING, x DOUBLE").repartition(5)
    got = {r.g: r.quantiles for r in grouped_quantiles(df, "g", "x", PROBS).collect()}
    want = {r.g: r.q for r in df.where("x IS NOT NULL").groupBy("g").agg(F.percentile("x", PROBS).alias("q")).collect()}
    assert got.keys() == want.keys() == {"a", "b"}
    assert all(abs(a - b) < 1e-9 for g in want for a, b in zip(got[g], want[g]))


def test_all_null_column_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x DOUBLE, y DOUBLE")
    row = exact_quantiles(df, {"x": "x", "y": "y"}, [0.5]).collect()[0]
    assert row["x"] is None and row["y"] == [1.5]
