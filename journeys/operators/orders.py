"""Matching hits and sessions to backend order records.

Backend ``frontendOrderId`` values are not unique (a cancelled second record
is common), and every match is kept: duplicate keys multiply rows. No join is
forced to broadcast; the order table is a fact table that grows with the data,
so Spark's size-checked broadcast (and AQE's runtime switch) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import session_key, valid_point, wkt_point_lat, wkt_point_lon


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_key: str,
) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``left_key = right_key``, NULL keys spread.

    A NULL key never matches, but in a shuffled join every NULL-keyed row
    hashes to the same reducer, and NULL is often the most common key (most
    sessions place no order). Each NULL key is therefore replaced in the join
    key by a stand-in unique to its row (a NUL character followed by
    ``spread_key``), which spreads those rows evenly. The join condition also
    requires the real key to be non-NULL, so a stand-in can never match and
    the result is exactly the plain left join. Spark still chooses between a
    size-checked broadcast and a sort-merge join.
    """
    probe = left.withColumn(
        "_join_key",
        F.coalesce(
            F.col(left_key).cast("string"),
            F.concat(F.lit("\u0000"), F.col(spread_key).cast("string")),
        ),
    )
    condition = (probe["_join_key"] == right[right_key].cast("string")) & probe[left_key].isNotNull()
    return probe.join(right, condition, "left").drop("_join_key")


def left_join_orders(
    left: DataFrame,
    orders: DataFrame,
    left_key: str = "transactionId",
    order_columns: tuple[str, ...] = ("backendOrderId", "status_id", "geopointDropoff"),
    spread_key: str = "session",
) -> DataFrame:
    """Left outer join of ``left`` to backend rows with ``frontendOrderId = left_key``.

    Sessions without an order (NULL key) are spread rather than sent to one
    reducer; see :func:`left_join_spreading_nulls`.
    """
    right = orders.where(F.col("frontendOrderId").isNotNull()).select(
        "frontendOrderId", *order_columns
    )
    return left_join_spreading_nulls(left, right, left_key, "frontendOrderId", spread_key)


def hits_to_orders(hits: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner match of hits to backend rows on exact id; every pair is one row."""
    keyed = hits.where(F.col("transactionId").isNotNull())
    right = orders.where(F.col("frontendOrderId").isNotNull()).select(
        "frontendOrderId", "backendOrderId", "status_id", "geopointDropoff"
    )
    return keyed.join(right, keyed["transactionId"] == right["frontendOrderId"], "inner").select(
        "session",
        "fullvisitorid",
        "hitNumber",
        "transactionId",
        "timeOnSite",
        "backendOrderId",
        "status_id",
        "geopointDropoff",
    )


def hit_transaction_ids(sessions: DataFrame) -> DataFrame:
    """Every non-NULL hit transaction id, one row per hit (repeats kept), with its session."""
    return (
        sessions.select(session_key().alias("session"), F.explode("hit.transactionId").alias("transactionId"))
        .where(F.col("transactionId").isNotNull())
    )


def orders_without_session(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Backend rows whose frontend id is NULL or appears on no hit, exactly compared.

    The hit ids are made distinct (partial aggregation before the exchange) and
    used in an anti join, so hot ids on the hit side never pile up in one task.
    Orders without an id stay out of the join, where they would share one key.
    """
    ids = hit_transaction_ids(sessions).select(F.col("transactionId").alias("tid")).distinct()
    with_id = orders.where(F.col("frontendOrderId").isNotNull())
    unmatched = with_id.join(ids, F.col("frontendOrderId") == F.col("tid"), "left_anti")
    return unmatched.unionByName(orders.where(F.col("frontendOrderId").isNull())).select(
        "backendOrderId", "frontendOrderId", "status_id", "orderTimestamp"
    )


def transactions_without_backend(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Hit transaction ids with no backend record, with their hit and session counts."""
    per_id = hit_transaction_ids(sessions).groupBy("transactionId").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("session").alias("sessions")
    )
    backend_ids = orders.where(F.col("frontendOrderId").isNotNull()).select("frontendOrderId").distinct()
    return per_id.join(
        backend_ids, per_id["transactionId"] == backend_ids["frontendOrderId"], "left_anti"
    ).select("transactionId", "hits", "sessions")


def duplicate_frontend_orders(orders: DataFrame) -> DataFrame:
    """Frontend ids held by two or more backend rows, with their distinct statuses."""
    return (
        orders.where(F.col("frontendOrderId").isNotNull())
        .groupBy("frontendOrderId")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set("status_id")).alias("statuses"),
            F.count(F.when(F.col("status_id") == 24, 1)).alias("delivered_records"),
        )
        .where(F.col("records") >= 2)
    )


def parse_dropoff_points(orders: DataFrame) -> DataFrame:
    """Longitude and latitude of each backend drop-off ``POINT(x y)`` text, and its validity."""
    lon = wkt_point_lon("geopointDropoff")
    lat = wkt_point_lat("geopointDropoff")
    return orders.select(
        "backendOrderId",
        lon.alias("dropoff_lon"),
        lat.alias("dropoff_lat"),
        valid_point(lon, lat).alias("valid"),
    )


def avg_time_to_order(hits: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean ``timeOnSite`` in minutes over every (session row, hit, backend row) match.

    The name is historical: it averages whole visit durations, counted once
    per matching hit and backend record, not the time until the order.
    """
    return hits_to_orders(hits, orders).agg((F.avg("timeOnSite") / 60.0).alias("avg_time_to_order"))
