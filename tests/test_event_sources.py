import datetime as dt

from pyspark.sql import functions as F

from funnelcake.functions.channels import CHANNELS, channel_group, channel_priority
from funnelcake.functions.urls import url_param
from funnelcake.plans import event_sources as es


def test_flatten_events_matches_sql(spark, sf001, matches_sql):
    matches_sql(es.flatten_events_query(spark, sf001), sf001, es.FLATTEN_EVENTS_SQL)


def test_extract_url_params_matches_sql(spark, odd, matches_sql):
    matches_sql(es.extract_url_params_query(spark, odd), odd, es.EXTRACT_URL_PARAMS_SQL)


def test_ingest_keeps_daily_distinct_rows(spark, odd):
    raw = es.Tables(spark, odd).web_events
    out = es.ingest_event_shards(raw)
    assert out.filter(F.lower("table_suffix").contains("intraday")).count() == 0
    assert out.count() == out.distinct().count()
    assert out.subtract(raw).count() == 0


def test_ingest_rerun_is_idempotent(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/events"
    first = es.run_ingest_event_shards(spark, sf0001, target).count()
    again = es.run_ingest_event_shards(spark, sf0001, target).count()
    assert first == again == es.ingest_event_shards_query(spark, sf0001).count()


def test_url_param_edges(spark):
    rows = [("https://x/?utm_source=&a=1",), ("https://x/?xgclid=abc&utm_source=Google%20Ads",),
            (None,), ("https://x/?utm_source=a&utm_source=b",), ("https://x/",)]
    df = spark.createDataFrame(rows, "u STRING")
    got = [(r.s, r.g) for r in df.select(url_param(F.col("u"), "utm_source").alias("s"),
                                         url_param(F.col("u"), "gclid").alias("g")).collect()]
    assert got == [("", None), ("Google%20Ads", "abc"), (None, None), ("a", None), (None, None)]


def test_channel_rules_in_order(spark):
    cases = [
        ("google", "referral", None, "Referral"),
        ("(direct)", "(none)", None, "Direct"),
        ("x", "y", "my cross-network push", "Cross-network"),
        ("amazon", "cpc", None, "Paid Shopping"),
        ("Google", "CPC", None, "Paid Search"),
        ("facebook", "paid_social", None, "Paid Social"),
        ("youtube", "ppc", None, "Paid Video"),
        ("x", "banner", None, "Display"),
        ("y", "z", "summer shop", "Organic Shopping"),
        ("instagram", "post", None, "Organic Social"),
        ("vimeo", "feed", None, "Organic Video"),
        ("bing", "organic", None, "Organic Search"),
        ("newsletter", "e-mail", None, "Email"),
        ("partner", "affiliate", None, "Affiliates"),
        ("radio", "audio", None, "Audio"),
        ("bulksms", "text", None, "SMS"),
        ("app", "web-push", None, "Mobile Push Notifications"),
        (None, None, None, "Fallback"),
        (None, "organic", None, "Organic Search"),
    ]
    df = spark.createDataFrame(cases, "s STRING, m STRING, c STRING, want STRING")
    got = df.select("want", channel_group(F.col("s"), F.col("m"), F.col("c"), F.lit("Fallback")).alias("g"))
    for r in got.collect():
        assert r.g == r.want, r
    assert set(CHANNELS) <= {c[3] for c in cases}


def test_channel_priority(spark):
    df = spark.createDataFrame([("Referral",), ("Paid Social",), ("Organic Search",), ("Display",)], "g STRING")
    assert [r.p for r in df.select(channel_priority(F.col("g")).alias("p")).collect()] == [1, 2, 7, 99]


def test_session_utm_first_value_in_session(spark):
    t = dt.datetime
    rows = [("u1", 1, t(2024, 1, 1, 10), None), ("u1", 1, t(2024, 1, 1, 11), "b"), ("u1", 1, t(2024, 1, 1, 11), "a"),
            ("u1", None, t(2024, 1, 1, 9), "n"), ("u1", None, t(2024, 1, 1, 8), None), ("u2", 1, t(2024, 1, 1), "")]
    df = spark.createDataFrame(rows, "user_pseudo_id STRING, session_id BIGINT, event_time TIMESTAMP, utm_source STRING")
    df = df.withColumn("utm_medium", F.lit(None).cast("string")).withColumn("utm_campaign", F.lit("c"))
    out = {(r.user_pseudo_id, r.session_id, r.event_time): r for r in es.session_utm(df).collect()}
    assert out[("u1", 1, t(2024, 1, 1, 10))].utm_source == "a"
    assert out[("u1", None, t(2024, 1, 1, 8))].utm_source == "n"
    assert out[("u2", 1, t(2024, 1, 1))].utm_source == ""
    assert all(r.utm_medium is None and r.utm_campaign == "c" for r in out.values())


def test_copies_with_other_acquisition_or_click_fields_are_one_event(spark, sf001):
    from pyspark.sql import functions as F
    from funnelcake.plans import event_sources
    from funnelcake.sources.tables import Tables
    events = Tables(spark, sf001).web_events
    # Made-up copies that differ in the user's first acquisition and have no last click.
    copies = events.withColumn("traffic_source", F.struct(F.lit("n").alias("name"), F.lit("m").alias("medium"),
                                                          F.lit("s").alias("source"))).withColumn(
        "session_traffic_source_last_click",
        F.lit(None).cast(events.schema["session_traffic_source_last_click"].dataType))
    both = event_sources.session_sources(events.union(copies))
    assert both.count() == event_sources.flatten_events(events).count()
    assert both.exceptAll(event_sources.session_sources(events)).count() == 0
