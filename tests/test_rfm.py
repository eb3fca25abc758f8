import datetime as dt

from pyspark.sql import functions as F

from funnelcake.plans import rfm


def test_rfm_base_matches_sql(spark, sf001, matches_sql):
    matches_sql(rfm.rfm_base_query(spark, sf001), sf001, rfm.RFM_BASE_SQL)


def test_rfm_scores_matches_sql(spark, sf001, matches_sql):
    matches_sql(rfm.rfm_scores_query(spark, sf001), sf001, rfm.RFM_SCORES_SQL)


def test_rfm_segments_matches_sql(spark, sf001, matches_sql):
    matches_sql(rfm.rfm_segments_query(spark, sf001), sf001, rfm.RFM_SEGMENTS_SQL)


def test_segment_summary_and_country_match_sql(spark, odd, matches_sql):
    matches_sql(rfm.segment_summary_query(spark, odd), odd, rfm.SEGMENT_SUMMARY_SQL)
    matches_sql(rfm.donor_country_query(spark, odd), odd, rfm.DONOR_COUNTRY_SQL)


def test_all_64_codes_are_named_and_only_null_is_other(spark):
    codes = [(100 * r + 10 * f + m,) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)] + [(None,)]
    df = spark.createDataFrame(codes, "code INT").select("code", rfm.segment_name(F.col("code")).alias("s"))
    rows = {r.code: r.s for r in df.collect()}
    assert rows.pop(None) == "Other"
    assert len(rows) == 64 and "Other" not in rows.values()


def test_scores_at_quartile_edges(spark):
    # Recency equal to p25 scores 3; frequency equal to p25 scores 1.
    gifts = spark.createDataFrame(
        [(1, "a", 1, 10.0, dt.date(2024, 1, 1), None, "web"),
         (2, "b", 2, 20.0, dt.date(2024, 1, 2), "United Kingdom (UK)", "web"),
         (3, "c", 3, None, dt.date(2024, 1, 3), "United Kingdom", "web"),
         (4, "d", 4, 40.0, dt.date(2024, 1, 4), None, "web"),
         (5, "e", 5, 50.0, dt.date(2024, 1, 5), None, "web")],
        "gift_id BIGINT, donor_id STRING, donations BIGINT, aud_revenue DOUBLE, dot DATE, nc STRING, channel STRING")
    scores = {r.donor_id: r for r in rfm.rfm_scores(rfm.rfm_base(gifts, as_of="2024-01-10")).collect()}
    # recency a..e = 9,8,7,6,5 -> p25=6, p50=7, p75=8
    assert [scores[k].r_score for k in "abcde"] == [1, 1, 2, 3, 4]
    # frequency 1..5 -> p25=2, p50=3, p75=4: 2 <= p25 gives 1, 3 is not < p50 so 3, 4 is not < p75 so 4
    assert [scores[k].f_score for k in "abcde"] == [1, 1, 3, 4, 4]
    assert scores["c"].m_score is None and scores["c"].rfm_code is None
    seg = rfm.rfm_segments(gifts, as_of="2024-01-10")
    assert seg.filter("donor_id = 'c'").first().segment == "Other"
    assert {r.country for r in seg.filter("donor_id = 'b'").collect()} == {"United Kingdom"}
