import datetime as dt

from pyspark.sql import functions as F

from funnelcake.operators.frames import global_row_number
from funnelcake.plans import attribution as at
from funnelcake.plans import event_sources as es


def test_session_sources_matches_sql(spark, sf001, matches_sql):
    matches_sql(es.session_sources_query(spark, sf001), sf001, at.SESSION_SOURCES_SQL)


def test_first_and_last_touch_match_sql(spark, sf001, matches_sql):
    matches_sql(at.first_touch_query(spark, sf001), sf001, at.FIRST_TOUCH_SQL)
    matches_sql(at.last_touch_query(spark, sf001), sf001, at.LAST_TOUCH_SQL)


def test_journeys_and_pre_signup_match_sql(spark, odd, matches_sql):
    matches_sql(at.user_journeys_query(spark, odd), odd, at.USER_JOURNEYS_SQL)
    matches_sql(at.pre_signup_touches_query(spark, odd), odd, at.PRE_SIGNUP_TOUCHES_SQL)


def test_attribution_wide_has_one_key_per_custom_row(spark, sf0001):
    wide = at.attribution_wide_query(spark, sf0001)
    custom = at.custom_touch_query(spark, sf0001)
    assert wide.count() == custom.count()
    assert custom.filter(F.col("custom_channel").isNull() & F.col("channel_group").isNotNull()).count() == 0


def _touch(user, brand, t, name, source, group="Direct", revenue=None, utm=None):
    return (user, brand, t, name, source, "m", "c", None, group, revenue, utm, None, None)


def test_touch_admission_and_custom_touch(spark):
    t = dt.datetime
    schema = ("user_pseudo_id STRING, brand STRING, event_time TIMESTAMP, event_name STRING, session_source STRING, "
              "session_medium STRING, session_campaign STRING, page_location STRING, channel_group STRING, "
              "revenue DOUBLE, utm_source STRING, utm_medium STRING, utm_campaign STRING")
    rows = [_touch("d1", "A", t(2024, 1, 1), "session_start", "google", "Organic Search", 5.0, "g"),
            _touch("d1", "A", t(2024, 1, 2), "session_start", "ref", "Referral", 7.0),
            _touch("d1", "A", t(2024, 1, 9), "session_start", "late", "Referral"),
            _touch("d2", "A", t(2024, 1, 1), "page_view", "x")]
    touches = spark.createDataFrame(rows, schema).withColumns(
        {"user_id": F.lit(None).cast("string"), "property_client_id": F.col("user_pseudo_id"),
         "first_touch_time": F.lit(None).cast("timestamp"), "user_campaign_name": F.lit(None).cast("string"),
         "user_medium": F.lit(None).cast("string"), "user_source": F.lit(None).cast("string")})
    # Made-up contacts: d1 has two contacts, the later one admits the 2 Jan touch; d2 has none.
    crm = spark.createDataFrame(
        [(1, "d1", t(2024, 1, 1, 23)), (2, "d1", t(2024, 1, 2, 1)), (3, None, t(2024, 2, 1))],
        "contact_id BIGINT, property_client_id STRING, property_createdate TIMESTAMP")
    adm = at.admitted_touches(touches, crm)
    assert sorted(r.session_source for r in adm.collect()) == ["google", "ref"]
    j = at.user_journeys(adm).first()
    assert (j.session_count, j.source_journey, j.page_path) == (2, "google,ref", None)
    c = at.custom_touch(adm).collect()
    assert len(c) == 1 and c[0].custom_channel == "Word of Mouth/Referral" and c[0].user_ltv == 7.0
    assert c[0].utm_custom_source == "g" and c[0].channel_priority == 1
    assert at.first_touch(adm).first().first_touch_source == "google"
    assert at.last_touch(adm).first().last_touch_source == "ref"


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(7)
    out = global_row_number(df, [F.col("k"), F.col("id")], "rn")
    rows = sorted((r.rn, r.k) for r in out.collect())
    assert [r[0] for r in rows] == list(range(1, 1001))
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_one_row_wide_picks_one_of_the_full_rows(spark, sf0001):
    touches = at._touches(spark, sf0001)
    full = at.attribution_wide(touches)
    one = at.attribution_wide(touches, one_row=True)
    assert one.count() == one.select(*at.KEY).distinct().count()
    assert one.select(*at.KEY).subtract(full.select(*at.KEY)).count() == 0
    assert full.select(*at.KEY).subtract(one.select(*at.KEY)).count() == 0
    assert one.subtract(full.select(*one.columns)).count() == 0


def _brute_journeys(rows):
    """Plain-Python journeys: one ordered concatenation per (device, brand)."""
    out = {}
    for key in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == key]
        starts = sorted((r[2], r[4]) for r in mine if r[3] == "session_start" and r[4] is not None)
        views = sorted((r[2], r[5]) for r in mine if r[3] == "page_view" and r[5] is not None)
        n = sum(1 for r in mine if r[3] == "session_start")
        out[key] = (n, ",".join(v for _, v in starts) if starts else None,
                    ",".join(v for _, v in views) if views else None)
    return out


def test_day_chunked_journeys_equal_one_ordered_concatenation(spark):
    t = dt.datetime
    # Made-up touches: ties at one instant, events either side of midnight, NULL
    # and empty values, a day with only NULL sources, a device with no views.
    rows = [
        ("hot", "b1", t(2024, 3, 1, 23, 59, 59), "session_start", "google", None),
        ("hot", "b1", t(2024, 3, 2, 0, 0, 0), "session_start", "bing", None),
        ("hot", "b1", t(2024, 3, 2, 0, 0, 0), "session_start", "afacebook", None),
        ("hot", "b1", t(2024, 3, 2, 0, 0, 0), "page_view", None, "https://x/a"),
        ("hot", "b1", t(2024, 3, 2, 0, 0, 0), "page_view", None, "https://x/"),
        ("hot", "b1", t(2024, 3, 3, 8, 0, 0), "session_start", None, None),
        ("hot", "b1", t(2024, 3, 4, 8, 0, 0), "session_start", "", None),
        ("hot", "b1", t(2024, 3, 4, 9, 0, 0), "page_view", None, ""),
        ("hot", "b1", t(2024, 3, 1, 12, 0, 0), "page_view", None, "https://x/z"),
        ("hot", "b2", t(2024, 3, 1, 12, 0, 0), "page_view", None, "https://y/"),
        ("cold", "b1", t(2024, 1, 1, 0, 0, 0), "session_start", "direct", None),
        ("cold", "b1", t(2024, 1, 1, 0, 0, 0), "click", "ignored", "https://ignored/"),
    ]
    rows += [("hot", "b1", t(2024, 3, 5) + dt.timedelta(minutes=7 * i), "page_view", None, f"https://x/{i % 13}")
             for i in range(600)]
    rows += [("hot", "b1", t(2024, 3, 5) + dt.timedelta(minutes=11 * i), "session_start", f"s{i % 5}", None)
             for i in range(300)]
    touches = spark.createDataFrame(
        rows, "user_pseudo_id STRING, brand STRING, event_time TIMESTAMP, event_name STRING, "
              "session_source STRING, page_location STRING")
    got = {(r.user_pseudo_id, r.brand): (r.session_count, r.source_journey, r.page_path)
           for r in at.user_journeys(touches).collect()}
    assert got == _brute_journeys(rows)
