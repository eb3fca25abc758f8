import datetime as dt

import pytest

from funnelcake.plans import person_days
from funnelcake.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_person_days_match_sql(spark, data_dir, matches_sql, folder):
    root = str(data_dir / folder)
    matches_sql(person_days.person_days_query(spark, root), root, person_days.PERSON_DAYS_SQL)


def test_days_join_devices_purchases_and_the_latest_contact(spark):
    """Made-up rows: devices a and b share a login; c is on its own."""
    def event(device, login, time, name="page_view", session=1, revenue=None):
        micros = int(dt.datetime.fromisoformat(f"{time}+00:00").timestamp() * 1e6)
        return {"brand": "x", "table_suffix": "20240101", "user_pseudo_id": device, "user_id": login, "event_name": name,
                "event_timestamp": micros, "event_params": [{"key": "ga_session_id", "value": {"int_value": session}}],
                "ecommerce": {"transaction_id": "t", "purchase_revenue_in_usd": revenue}}

    view = event("a", "ann", "2024-01-01T10:00")
    rows = [view, view, event("b", "ann", "2024-01-01T23:59"), event("b", "ann", "2024-01-02T00:00", session=None),
            event("a", "ann", "2024-01-03T08:00", "purchase", 2, 5.0),
            event("b", "ann", "2024-01-04T08:00", "purchase", 2, 7.0), event("c", None, "2024-01-03T08:00"),
            event("a", "ann", "2024-01-01T11:00") | {"table_suffix": "intraday_20240101"}]
    contacts = [(1, "a", dt.datetime(2024, 1, 2, 20), "lead", "d"), (2, "b", dt.datetime(2024, 1, 2, 20), "customer", "d"),
                (3, "b", dt.datetime(2024, 1, 4), None, "d"), (4, None, dt.datetime(2024, 1, 1), "lead", "d")]
    found = person_days.person_days(
        spark.createDataFrame(rows, SCHEMAS["web_events"]), spark.createDataFrame([], SCHEMAS["device_emails"]),
        spark.createDataFrame(contacts, SCHEMAS["crm_contacts"]))
    day = lambda number: dt.date(2024, 1, number)
    assert sorted(map(tuple, found.collect())) == [
        ("a", day(1), 2, 2, 2, 0, 0.0, None), ("a", day(2), 1, 0, 1, 0, 0.0, "customer"),
        ("a", day(3), 1, 1, 1, 1, 7.0, "customer"), ("a", day(4), 1, 1, 1, 0, 0.0, None),
        ("c", day(3), 1, 1, 1, 0, 0.0, None)]


def test_person_day_job_overwrites(spark, sf0001, scratch_dir):
    for _ in range(2):
        table = person_days.run_person_days(spark, sf0001, f"{scratch_dir}/days")
    assert table.count() == table.select("person_id", "date").distinct().count() > 0
