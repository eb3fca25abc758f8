from collections import defaultdict

import pytest

from funnelcake.plans import cohorts, purchase_touches
from funnelcake.plans.event_sources import channel_grouping, daily_shards
from funnelcake.plans.identities import device_identities
from funnelcake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_match_sql(spark, data_dir, matches_sql, folder):
    root = str(data_dir / folder)
    matches_sql(cohorts.acquisition_cohorts_query(spark, root), root, cohorts.ACQUISITION_COHORTS_SQL)


def _plain_touches(tables):
    """Touches by looping over every purchase and all sessions of its person."""
    persons = {r.user_pseudo_id: r.person_id
               for r in device_identities(tables.web_events, tables.device_emails).collect()}
    first = lambda value: (value is not None, value or "")
    deals, sessions = defaultdict(list), defaultdict(list)
    for r in (daily_shards(tables.web_events).filter("event_name = 'purchase'")
              .selectExpr("brand", "user_pseudo_id", "timestamp_micros(event_timestamp) AS time", "ecommerce",
                          "string(event_timestamp) AS stamp").collect()):
        number = r.ecommerce and r.ecommerce.transaction_id
        deals[r.brand, persons[r.user_pseudo_id], r.stamp if number is None else number].append(
            (r.time, r.ecommerce and r.ecommerce.purchase_revenue_in_usd))
    for r in channel_grouping(tables.web_events).filter("event_name = 'session_start'").collect():
        sessions[r.brand, persons[r.user_pseudo_id]].append(r)
    for (brand, person, number), events in deals.items():
        won = min(time for time, _ in events)
        value = max((v for _, v in events if v is not None), default=None)
        touches = sorted((r for r in sessions[brand, person] if r.event_time <= won),
                         key=lambda r: (r.event_time, first(r.session_source), first(r.session_medium)))
        for order, r in enumerate(touches, 1):
            yield (f"{brand}|{person}|{number}", person, won.date(), won, r.event_time.date(), r.session_source,
                   r.session_medium, order, len(touches), value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_touches_of_purchases_match_a_plain_search(spark, data_dir, folder):
    tables = Tables(spark, str(data_dir / folder))
    found = purchase_touches.purchase_touches(tables.web_events, tables.device_emails)
    expected = sorted(_plain_touches(tables), key=repr)
    assert expected and sorted(map(tuple, found.drop("channel_campaign").collect()), key=repr) == expected
