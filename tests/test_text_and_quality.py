import math

import numpy as np
from pyspark.sql import functions as F

from funnelcake.operators.correlation import column_profile, correlation_matrix
from funnelcake.plans import mail_text as mt
from funnelcake.plans import quality as qa
from funnelcake.sources.tables import SCHEMAS


def test_mail_queries_match_sql(spark, odd, matches_sql):
    matches_sql(mt.click_summary_query(spark, odd), odd, mt.CLICK_SUMMARY_SQL)
    matches_sql(mt.message_text_metrics_query(spark, odd), odd, mt.MESSAGE_TEXT_METRICS_SQL)
    matches_sql(mt.message_tokens_query(spark, odd), odd, mt.MESSAGE_TOKENS_SQL)


def test_quality_queries_match_sql(spark, odd, matches_sql):
    matches_sql(qa.daily_export_metrics_query(spark, odd), odd, qa.DAILY_EXPORT_METRICS_SQL)
    matches_sql(qa.reconcile_daily_sources_query(spark, odd), odd, qa.RECONCILE_DAILY_SOURCES_SQL)
    matches_sql(qa.user_engagement_extract_query(spark, odd), odd, qa.USER_ENGAGEMENT_EXTRACT_SQL)


def test_reconcile_equal_sides_give_zero(spark, sf0001):
    daily = qa.daily_export_metrics_query(spark, sf0001)
    out = qa.reconcile_daily_sources(daily, daily.select("date", "transactions", "revenue"))
    assert out.filter((F.col("transactions_diff") != 0) | (F.abs("revenue_diff") > 1e-9)).count() == 0


def test_emotion_profile_counts_distinct_words(spark):
    # Made-up messages and a made-up lexicon.
    clicks = spark.createDataFrame(
        [(1, "a@x.com", "Happy happy day", "Joy and fear, joy!", None, 1.0, 10.0),
         (2, "b@y.com", "Plain", "nothing", None, None, 0.0)],
        "click_id BIGINT, recipient_email STRING, subject STRING, body_text STRING, click_time TIMESTAMP, "
        "duration_minutes DOUBLE, subtotal DOUBLE")
    words = spark.createDataFrame(
        [("happy", "emotion", "joy"), ("joy", "emotion", "joy"), ("Fear ", "emotion", "fear"),
         ("fear", "emotion", "negative"), ("and", "stop", None), ("day", "product", None)], SCHEMAS["word_lists"])
    prof = {r.subject: r for r in mt.emotion_profile(clicks, words).collect()}
    assert prof["Happy happy day"].joy == 2 and prof["Happy happy day"].fear == 1
    assert prof["Happy happy day"].negative == 1 and prof["Plain"].joy == 0
    toks = {(r.part, r.word): r.n for r in mt.message_tokens(clicks, words).collect()
            if r.subject == "Happy happy day"}
    assert toks[("subject", "happy")] == 2 and ("subject", "day") not in toks and ("body", "and") not in toks


def test_correlation_matrix_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    rows = [(float(a), float(a * 2 + b), int(i % 7), None if i % 5 == 0 else float(b))
            for i, (a, b) in enumerate(zip(x, rng.normal(size=50)))]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c BIGINT, d DOUBLE")
    got = {(r.col_a, r.col_b): r.correlation for r in correlation_matrix(df).collect()}
    assert len(got) == 16 and got[("a", "a")] == 1.0
    arr = np.array([[r[0], r[1], r[2]] for r in rows])
    want = np.corrcoef(arr.T)
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert math.isclose(got[(a, b)], want[i, j], abs_tol=1e-9)
    keep = [r for r in rows if r[3] is not None]
    assert math.isclose(got[("a", "d")], np.corrcoef([r[0] for r in keep], [r[3] for r in keep])[0, 1], abs_tol=1e-9)
    assert got[("a", "d")] == got[("d", "a")]


def test_zero_variance_and_single_row_give_null(spark):
    df = spark.createDataFrame([(1.0, 0, 5.0), (2.0, 0, None), (3.0, 0, None)], "a DOUBLE, z INT, s DOUBLE")
    got = {(r.col_a, r.col_b): r.correlation for r in correlation_matrix(df).collect()}
    assert got[("a", "z")] is None and got[("z", "z")] is None and got[("a", "s")] is None
    assert got[("a", "a")] == 1.0


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "x"), (None, "y")], "n BIGINT, s STRING")
    prof = {r.column_name: r for r in column_profile(df).collect()}
    assert (prof["n"].ordinal, prof["n"].data_type, prof["n"].rows, prof["n"].nulls) == (1, "bigint", 4, 1)
    assert (prof["n"].q1, prof["n"].median, prof["n"].q3, prof["n"].mean) == (1.5, 2.0, 2.5, 2.0)
    assert prof["s"].distinct_values == 2 and prof["s"].median is None


def test_profile_counts_distinct_values_of_every_type(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
          (double('NaN'), 9007199254740993, array(1, NULL), named_struct('a', NULL, 'b', 'x'), timestamp'2024-01-01 00:00:00.000001'),
          (double('NaN'), 9007199254740992, array(1), named_struct('a', 'x', 'b', NULL), timestamp'2024-01-01 00:00:00.000002'),
          (-0.0D, 9007199254740992, NULL, NULL, NULL),
          (0.0D, NULL, array(1), named_struct('a', NULL, 'b', 'x'), NULL) AS t (d, n, list, pair, time)""")
    df = df.withColumn("times", F.array("time"))
    profile = column_profile(df).collect()
    assert [(r.column_name, r.nulls, r.distinct_values) for r in profile] == [
        ("d", 0, 2), ("n", 1, 2), ("list", 1, 2), ("pair", 1, 2), ("time", 2, 2), ("times", 0, 3)]
    assert profile[0].median == 0
    empty = column_profile(df.limit(0)).collect()
    assert len(empty) == 6 and all(r.rows == r.distinct_values == 0 and r.median is None for r in empty)
