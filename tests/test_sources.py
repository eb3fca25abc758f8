"""Landed JSON-lines and CSV tables read with the declared schemas, and the run log."""

from __future__ import annotations

import os

import pytest
from funnelcake.sources.sinks import append_run_record, export_csv, read_run_log
from funnelcake.sources.tables import Tables, read_table

from conftest import normalise


def _land(spark, root, scratch, name, fmt):
    df = read_table(spark, root, name)
    target = os.path.join(scratch, f"{name}.{fmt}")
    if fmt == "csv":
        export_csv(df, target)
    else:
        df.write.mode("overwrite").json(target)
    return df


@pytest.mark.parametrize("name", ["venue_reviews", "venues", "web_events", "lead_pages"])
def test_json_lines_round_trip(spark, odd, scratch_dir, name):
    df = _land(spark, odd, scratch_dir, name, "json")
    back = read_table(spark, scratch_dir, name, fmt="json")
    assert back.schema == df.schema
    assert normalise(back.collect()) == normalise(df.collect())


@pytest.mark.parametrize("name", ["gifts", "basket_lines", "device_sessions", "mail_clicks"])
def test_csv_round_trip(spark, odd, scratch_dir, name):
    df = _land(spark, odd, scratch_dir, name, "csv")
    back = read_table(spark, scratch_dir, name, fmt="csv")
    assert back.schema == df.schema
    # CSV writes NULL and the empty string alike, so compare with empty strings read as NULL.
    expected = df.na.replace("", None) if any(t == "string" for _, t in df.dtypes) else df
    assert normalise(back.collect()) == normalise(expected.collect())


def test_csv_without_declared_schema_infers_types(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "lookup.csv")
    spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "k INT, v STRING, x DOUBLE") \
        .write.option("header", True).csv(folder)
    back = read_table(spark, scratch_dir, "lookup", fmt="csv")
    assert dict(back.dtypes) == {"k": "int", "v": "string", "x": "double"}
    assert sorted(r.k for r in back.collect()) == [1, 2]


def test_unknown_format_is_refused(spark, odd):
    with pytest.raises(ValueError):
        read_table(spark, odd, "gifts", fmt="avro")


def test_run_log_appends_records(spark, scratch_dir):
    log = os.path.join(scratch_dir, "run_log")
    append_run_record(spark, log, "rfm_segments", "/tables/rfm", "written", 120)
    append_run_record(spark, log, "leads_incremental_load", "/tables/leads", "skipped_empty", 0)
    append_run_record(spark, log, "rfm_segments", "/tables/rfm", "written", None)
    rows = read_run_log(spark, log).orderBy("logged_at", "status").collect()
    assert len(rows) == 3
    assert sorted((r.job, r.status, -1 if r.row_count is None else r.row_count) for r in rows) == [
        ("leads_incremental_load", "skipped_empty", 0), ("rfm_segments", "written", -1),
        ("rfm_segments", "written", 120)]
    assert all(r.logged_at is not None for r in rows)
