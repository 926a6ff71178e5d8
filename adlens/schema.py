"""Declared schemas of the tables the jobs read.

Reading with a declared schema (rather than inferring one) fixes column
types across files and lets a load fail early when a column is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_TEXT_COLUMNS = ["month", "campaign_number", "user_engagement", "banner", "placement"]
AD_FLOAT_COLUMNS = ["cost", "revenue", "post_click_sales_amount"]
AD_NUMERIC_FEATURES = [
    "day",
    "displays",
    "cost",
    "clicks",
    "revenue",
    "post_click_conversions",
    "post_click_sales_amount",
]

AD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("campaign_number", T.StringType()),
        T.StructField("user_engagement", T.StringType()),
        T.StructField("banner", T.StringType()),
        T.StructField("placement", T.StringType()),
        T.StructField("displays", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("post_click_conversions", T.LongType()),
        T.StructField("post_click_sales_amount", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
AD_COLUMNS = [f.name for f in AD_ROW_SCHEMA.fields]

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

LOGIN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PAGE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
PAGE_REQUEST_COLUMNS = [f.name for f in PAGE_REQUEST_SCHEMA.fields]

LOGOUT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

APP_USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("password_digest", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "ad_performance": AD_ROW_SCHEMA,
    "auth_sessions": SESSION_SCHEMA,
    "login_events": LOGIN_EVENT_SCHEMA,
    "page_requests": PAGE_REQUEST_SCHEMA,
    "logout_events": LOGOUT_EVENT_SCHEMA,
    "app_users": APP_USER_SCHEMA,
}
