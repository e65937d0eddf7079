"""Declared schemas of the inputs.

The session export is nested exactly as the web-analytics export delivers it:
one row per exported visit row, an array of hits, and per hit an array of
``(index, value)`` custom dimensions. Reading with these schemas (instead of
inferring) keeps the plan stable and lets Parquet prune nested fields.

Times are stored as UTC wall-clock timestamps without a zone
(``timestamp_ntz``); keeping that type makes every date and duration below
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOM_DIMENSION = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("isInteractive", T.BooleanType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("customDimensions", T.ArrayType(CUSTOM_DIMENSION)),
    ]
)

SESSION_EXPORT = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitNumber", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("timeOnSite", T.LongType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("deviceCategory", T.StringType()),
                    T.StructField("browser", T.StringType()),
                    T.StructField("isMobile", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "geoNetwork",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
        T.StructField("hit", T.ArrayType(HIT)),
        T.StructField("exportTime", T.TimestampNTZType()),
    ]
)

BACKEND_ORDERS = T.StructType(
    [
        T.StructField("backendOrderId", T.LongType()),
        T.StructField("frontendOrderId", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("geopointDropoff", T.StringType()),
        T.StructField("orderTimestamp", T.TimestampNTZType()),
    ]
)

VISITOR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

CUSTOM_DIMENSION_DEFS = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

ORDER_STATUS_CODES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("is_final", T.BooleanType()),
    ]
)

#: Declared schema of every table the library reads, by table name.
TABLES: dict[str, T.StructType] = {
    "session_export": SESSION_EXPORT,
    "backend_orders": BACKEND_ORDERS,
    "visitor_requests": VISITOR_REQUESTS,
    "custom_dimension_defs": CUSTOM_DIMENSION_DEFS,
    "order_status_codes": ORDER_STATUS_CODES,
}
