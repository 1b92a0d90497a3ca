"""Declared column names and types of the raw tables.

Reads never infer types: every source is checked against these schemas and
cast to them, so a changed upstream type fails the job instead of silently
changing results.
"""

from pyspark.sql import types as T

AD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ad_impression_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("net_value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("duration", T.LongType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("completion_rate", T.DoubleType()),
    ]
)

IDENTITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("avg_bitrate", T.LongType()),
        T.StructField("buffering_count", T.LongType()),
        T.StructField("total_watch_time", T.DoubleType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("connection_type", T.StringType()),
    ]
)

MODEL_ALIAS_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMAS = {
    "ad_log": AD_LOG_SCHEMA,
    "ir_df": IDENTITY_SCHEMA,
    "qoe_df": SESSION_SCHEMA,
    "model_aliases": MODEL_ALIAS_SCHEMA,
}

# Older impression tables carry revenue under this name instead of net_value.
LEGACY_COLUMN_NAMES = {"ad_log": {"net_value": "NetValue"}}
