import datetime as dt

from pyspark.sql import functions as F

from funnelcake.plans import device_report as dr
from funnelcake.sources.tables import SCHEMAS


def test_report_matches_sql(spark, odd, matches_sql):
    matches_sql(dr.chunked_device_report_query(spark, odd), odd, dr.CHUNKED_DEVICE_REPORT_SQL)


def test_chunks_keep_the_tail(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 30),), (dt.date(2024, 1, 31),),
                                  (dt.date(2024, 10, 27),), (dt.date(2024, 11, 1),)], "d DATE")
    first, last = dr.chunk_bounds(F.col("d"), F.to_date(F.lit("2024-01-01")), F.to_date(F.lit("2024-11-01")))
    got = [(r.a, r.b) for r in days.select(first.alias("a"), last.alias("b")).collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 1, 30)), (dt.date(2024, 1, 1), dt.date(2024, 1, 30)),
                   (dt.date(2024, 1, 31), dt.date(2024, 2, 29)), (dt.date(2024, 10, 27), dt.date(2024, 11, 1)),
                   (dt.date(2024, 10, 27), dt.date(2024, 11, 1))]


def _event(day, ts, name, session, msec=None, suffix=None, url="https://www.shop.example/p?x=1"):
    params = [("ga_session_id", (None, session, None)), ("page_location", (url, None, None))]
    if msec is not None:
        params.append(("engagement_time_msec", (None, msec, None)))
    return (day, suffix or day, "A", ts, name, "dev1", None, None, params, None,
            (("google", "cpc", "Paid Search", "c1"),), None, None, None, ("DE", "Berlin"),
            ("mobile", "en", "Android", "Android 14"))


def test_sessions_engagement_and_repeats(spark):
    rows = [_event("20240101", 1, "page_view", 7),
            _event("20240101", 2, "page_view", 7),
            _event("20240101", 2, "page_view", 7),                      # exact repeat: counted once
            _event("20240102", 3, "session_start", 8, msec=500),
            _event("20240102", 3, "session_start", 8, msec=500, suffix="intraday_20240102"),
            _event("20240103", 4, "scroll", None)]                      # no session id: an event, not a session
    events = spark.createDataFrame(rows, SCHEMAS["web_events"])
    out = dr.chunked_device_report(events, "2024-01-01", "2024-01-31").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.chunk_start, r.chunk_end) == (dt.date(2024, 1, 1), dt.date(2024, 1, 30))
    assert (r.host_name, r.session_source_medium, r.operating_system_with_version) == \
        ("www.shop.example", "google / cpc", "Android Android 14")
    assert (r.sessions, r.engaged_sessions, r.event_count) == (2, 1, 4)
    assert r.bounce_rate == 0.5 and abs(r.average_session_duration - 0.25) < 1e-12
