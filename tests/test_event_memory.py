"""No task may gather and keep all events of one device, or all events that it reads."""

import pytest

from funnelcake.plans import attribution, event_sources, mix_model, quality, source_variants, tracking_audit
from funnelcake.sources.tables import SCHEMAS, Tables


@pytest.fixture()
def large_tables(spark):
    """Joins planned as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    event_sources.build_event_sources_query,
    event_sources.extract_url_params_query,
    event_sources.flatten_events_query,
    event_sources.channel_grouping_query,
    event_sources.session_sources_query,
    attribution.pre_signup_touches_query,
    attribution.user_journeys_query,
    attribution.first_touch_query,
    attribution.last_touch_query,
    attribution.custom_touch_query,
])
def test_joins_do_not_sort_events(spark, sf0001, large_tables, query):
    assert "SortMergeJoin" not in plan_of(query(spark, sf0001))


def test_sources_are_counted_without_sorting_events_for_joins(spark, sf0001, large_tables, monkeypatch):
    monkeypatch.setattr(source_variants, "source_variants", lambda counted: counted)
    assert "SortMergeJoin" not in plan_of(source_variants.source_variants_query(spark, sf0001))


def test_exposure_is_counted_without_sorting_events_for_joins(spark, sf0001, large_tables, monkeypatch):
    events, plans = Tables(spark, sf0001).web_events, []
    monkeypatch.setattr(type(events), "checkpoint", lambda counted: plans.append(plan_of(counted)) or counted)
    mix_model.daily_exposure(events)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_best_touches_are_joined_without_sorting_them(spark, sf0001, large_tables):
    assert "SortMergeJoin [channel_priority" not in plan_of(attribution.attribution_wide_query(spark, sf0001))


def test_audited_sessions_are_not_sorted_by_device(spark, sf0001, large_tables):
    assert "SortMergeJoin [user_pseudo_id" not in plan_of(tracking_audit.tracking_audit_query(spark, sf0001))


def test_contacts_are_joined_without_sorting_events(spark, sf0001, large_tables):
    tables = Tables(spark, sf0001)
    sources = event_sources.event_sources(tables.web_events)
    assert "SortMergeJoin" not in plan_of(attribution.admitted_touches(sources, tables.crm_contacts))


@pytest.mark.parametrize("query", [
    quality.user_engagement_extract_query,
    event_sources.ingest_event_shards_query,
])
def test_events_are_dealt_out_before_they_are_grouped(spark, sf0001, query):
    # Plans are printed from the last step to the first.
    plan = plan_of(query(spark, sf0001))
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_engagement_of_a_profile_over_days_and_sessions(spark):
    """Made-up events: two sessions on two days, one purchase told twice, one event without engagement."""
    def event(day, name, session, msec, user=None, bought=None):
        params = [("ga_session_id", (None, session, None)), ("engagement_time_msec", (None, msec, None))]
        return (day, day, "b", 1, name, "d", user, 1, params, ("n", "m", "s"), None, ("Yes", "Yes"), (5.0, "EUR"),
                bought and (bought, 2.0, 3.0), ("NL", None), ("mobile", "nl", "iOS", "17"))

    rows = [event("20240101", "session_start", 1, 1000, "u"), event("20240101", "purchase", 1, 2000, "u", "t"),
            event("20240102", "purchase", 1, None, "v", "t"), event("20240102", "session_start", 2, 6000),
            event("20240102", "user_engagement", None, None)]
    row, = quality.user_engagement_extract(spark.createDataFrame(rows, SCHEMAS["web_events"])).collect()
    assert row[8:] == (3.0, 1.0, 0.1, 2, 5, 0.5, 2, 2, 1, 4.0, 6.0)
