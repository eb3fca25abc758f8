"""The tracking audit and the pages of the best customers against plain loops over the rows."""

from collections import defaultdict

import numpy as np
import pytest

from funnelcake.plans.customer_pages import best_customer_pages_query
from funnelcake.plans.event_sources import session_sources_query
from funnelcake.plans.identities import device_identities_query
from funnelcake.plans.leads import leads_landing_flatten_query
from funnelcake.plans.tracking_audit import tracking_audit_query
from funnelcake.sources.tables import Tables


def daily_rows(spark, root):
    rows = Tables(spark, root).web_events.select(
        "brand", "user_pseudo_id", "event_timestamp", "event_name", "table_suffix", "ecommerce", "event_params").collect()
    return [r for r in rows if "intraday" not in r["table_suffix"].lower()]


def purchase(row):
    found = row["ecommerce"]
    return (found["transaction_id"], found["purchase_revenue_in_usd"]) if found else (None, None)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_equals_a_plain_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows, tables = daily_rows(spark, root), Tables(spark, root)
    complete, moments, tagged = defaultdict(bool), defaultdict(set), defaultdict(bool)
    for r in rows:
        if r["event_name"] == "purchase":
            (number, revenue), moment = purchase(r), (r["user_pseudo_id"], r["event_timestamp"])
            complete[r["brand"], moment] |= number is not None and (revenue or 0) > 0
            if number is not None:
                moments[r["brand"], number].add(moment)
    for r in session_sources_query(spark, root).collect():
        if r["session_id"] is not None:
            tagged[r["brand"], (r["user_pseudo_id"], r["session_id"])] |= r["session_source"] not in (None, "", "(not set)")
    bots = {r[0] for r in tables.device_sessions.where("user_type = 'bots'").select("custom_user_client_id").collect()}
    devices = {r["user_pseudo_id"] for r in rows}
    expected = {}
    for brand in {r["brand"] for r in rows}:
        of = lambda table: [value for (b, *_), value in table.items() if b == brand]
        expected["purchase_incomplete", brand] = len(of(complete)), sum(not v for v in of(complete))
        expected["purchase_repeated", brand] = len(of(moments)), sum(len(v) > 1 for v in of(moments))
        expected["session_untagged", brand] = len(of(tagged)), sum(not v for v in of(tagged))
        expected["session_bot", brand] = len(of(tagged)), sum(
            b == brand and device in bots - {"(not set)"} for b, (device, _) in tagged)
    clients = [r[0] for r in tables.crm_contacts.select("property_client_id").collect()]
    expected["contact_unlinked", None] = len(clients), sum(c not in devices for c in clients)
    leads = defaultdict(bool)
    for r in leads_landing_flatten_query(spark, root).where("id IS NOT NULL").collect():
        leads[r["id"]] |= bool(r["utm_source_lead"])
    expected["lead_untagged", None] = len(leads), sum(not v for v in leads.values())
    got = {(r["check_name"], r["brand"]): (r["checked"], r["failed"]) for r in tracking_audit_query(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pages_equal_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    person = {r["user_pseudo_id"]: r["person_id"] for r in device_identities_query(spark, root).collect()}
    deals, views = defaultdict(list), []
    for r in daily_rows(spark, root):
        who, when = person[r["user_pseudo_id"]], r["event_timestamp"]
        if r["event_name"] == "purchase":
            number, revenue = purchase(r)
            deals[who, r["brand"], number or str(when)].append((when, revenue))
        elif r["event_name"] == "page_view":
            pages = [p["value"]["string_value"] for p in r["event_params"] or [] if p["key"] == "page_location"]
            if pages and pages[0] is not None:
                views.append((who, when, pages[0].split("?")[0].split("#")[0]))
    value, bought = defaultdict(float), {}
    for (who, *_), found in deals.items():
        value[who] += max((revenue for _, revenue in found if revenue is not None), default=0)
        bought[who] = min(bought.get(who, np.inf), min(found, key=lambda f: f[0])[0])
    limit = np.quantile(list(value.values()), 0.9)
    best = {who for who in value if value[who] >= limit}
    viewers = defaultdict(set)
    for who, when, page in views:
        if who in bought and when <= bought[who]:
            viewers[page].add(who)
    got = {r["page"]: (r["best_viewers"], r["other_viewers"], r["best_share"]) for r in
           best_customer_pages_query(spark, root).collect()}
    assert got == {page: (len(who & best), len(who - best), pytest.approx(len(who & best) / len(best)))
                   for page, who in viewers.items()}
