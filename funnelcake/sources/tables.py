"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (rather than inferring it) keeps every job's
plan stable across files and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_PARAM = "STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>>"

LEAD_RECORD = (
    "STRUCT<id: STRING, person_id: BIGINT, title: STRING, update_time: TIMESTAMP, add_time: TIMESTAMP, "
    "label_ids: ARRAY<STRING>, value: STRUCT<amount: DOUBLE, currency: STRING>, owner_id: BIGINT, "
    "source_name: STRING, "
    "`f3a91c0e7b2d4e5f8a6c1b0d9e2f3a4b5c6d7e8f`: STRING, `0b7e2d9c4a1f6e3b8d5c2a9f0e7b4d1c6a3f8e5b`: STRING, "
    "`9c4e1b7a2d8f5c0e3b6a9d2f7c4e1b8a5d0f3c6e`: STRING, `2e8b5d1f7a4c0e6b3d9f2a8c5e1b7d4a0f6c3e9b`: STRING, "
    "`7d1a4f8c2e6b0d3f9a5c1e7b4d0a8f2c6e3b9d5a`: STRING>"
)

SCHEMAS: dict[str, str] = {
    "web_events": (
        "event_date STRING, table_suffix STRING, brand STRING, event_timestamp BIGINT, event_name STRING, "
        "user_pseudo_id STRING, user_id STRING, user_first_touch_timestamp BIGINT, "
        f"event_params ARRAY<{EVENT_PARAM}>, "
        "traffic_source STRUCT<name: STRING, medium: STRING, source: STRING>, "
        "session_traffic_source_last_click STRUCT<cross_channel_campaign: STRUCT<source: STRING, medium: STRING, "
        "default_channel_group: STRING, campaign_name: STRING>>, "
        "privacy_info STRUCT<analytics_storage: STRING, ads_storage: STRING>, "
        "user_ltv STRUCT<revenue: DOUBLE, currency: STRING>, "
        "ecommerce STRUCT<transaction_id: STRING, purchase_revenue: DOUBLE, purchase_revenue_in_usd: DOUBLE>, "
        "geo STRUCT<country: STRING, city: STRING>, "
        "device STRUCT<category: STRING, language: STRING, operating_system: STRING, operating_system_version: STRING>"
    ),
    "crm_contacts": (
        "contact_id BIGINT, property_client_id STRING, property_createdate TIMESTAMP, "
        "lifecycle_stage STRING, email_domain STRING"
    ),
    "deal_touches": (
        "deal_id STRING, person_id STRING, deal_created_date DATE, won_time TIMESTAMP, touchpoint_date DATE, "
        "channel_campaign STRING, touch_order INT, total_touches INT, deal_value DOUBLE"
    ),
    "gifts": (
        "gift_id BIGINT, donor_id STRING, donations BIGINT, aud_revenue DOUBLE, dot DATE, nc STRING, channel STRING"
    ),
    "basket_lines": (
        "transaction_id STRING, date DATE, currency_code STRING, item_name STRING, item_category STRING, "
        "item_category3 STRING, item_category4 STRING, item_variant STRING, item_revenue DOUBLE, property_id STRING"
    ),
    "basket_donors": "transaction_id STRING, donor_id STRING",
    "device_emails": "user_pseudo_id STRING, email_hash STRING, seen_at TIMESTAMP",
    "venues": (
        "business_id STRING, name STRING, city STRING, stars DOUBLE, review_count BIGINT, categories STRING, "
        "attributes MAP<STRING, STRING>, checkin_dates STRING"
    ),
    "venue_reviews": (
        "review_id STRING, business_id STRING, user_id STRING, stars DOUBLE, useful BIGINT, text STRING, "
        "date TIMESTAMP"
    ),
    "mail_clicks": (
        "click_id BIGINT, recipient_email STRING, subject STRING, body_text STRING, click_time TIMESTAMP, "
        "duration_minutes DOUBLE, subtotal DOUBLE"
    ),
    "word_lists": "word STRING, list STRING, label STRING",
    "lead_pages": (
        f"page_key BIGINT, status STRING, fetched_at TIMESTAMP, data ARRAY<{LEAD_RECORD}>, "
        "additional_data STRUCT<pagination: STRUCT<start: BIGINT, limit: BIGINT, "
        "more_items_in_collection: BOOLEAN, next_start: BIGINT>>"
    ),
    "device_sessions": (
        "custom_user_client_id STRING, session_source_medium STRING, region STRING, host_name STRING, "
        "mobile_device_model STRING, screen_resolution STRING, operating_system_with_version STRING, "
        "browser STRING, total_users BIGINT, sessions BIGINT, engaged_sessions BIGINT, bounce_rate DOUBLE, "
        "average_session_duration DOUBLE, event_count BIGINT, user_type STRING"
    ),
    "funnel_users": (
        "user_pseudo_id STRING, campaign_id STRING, campaign_name STRING, device_category STRING, os STRING, "
        "city STRING, landing_page_path STRING, source STRING, medium STRING, days_ad_to_stage2 DOUBLE, "
        "days_stage2_to_stage4 DOUBLE, days_stage4_to_stage6 DOUBLE, reached_stage_2 INT, reached_stage_4 INT, "
        "reached_stage_6 INT"
    ),
}


FORMATS = ("parquet", "json", "csv")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under the folder ``root`` (``name.parquet``, ``name.json`` or ``name.csv``)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` picks the landed file format: Parquet, JSON lines (one record per
    line, nested fields allowed) or CSV with a header row.  With a declared
    schema none of them is sampled for types, so every file of a large
    folder is read with the same columns; a CSV table without a declared
    schema falls back to type inference.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; one of {FORMATS}")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    path = table_path(root, name, fmt)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        reader = reader.option("header", True)
        if name not in SCHEMAS:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    return reader.parquet(path)


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path``, which may be one file or a folder that files land in."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern that matches the path alone: a plain path to a single file is not accepted as a stream source.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Lazy accessor for the raw tables under one folder: ``Tables(spark, root).gifts``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.fmt)
