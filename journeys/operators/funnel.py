"""From pivoted hits to one row per funnel session.

Order of steps (it changes answers, so it is fixed):

1. keep hits that have both coordinates;
2. relabel any hit that carries a transaction id as the order screen;
3. keep only the funnel screens, compared exactly (case and spaces count);
4. mark start points (browsing screens) and end points (the order screen);
5. roll up per session: independent ``max`` of visitor, platform and
   transaction id, and the start / end point of the lowest-hitNumber hit that
   has one (NULL hitNumber last), so the pick is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import (
    great_circle_km,
    over_threshold,
    parse_number,
    point_distance_km,
    valid_point,
)
from journeys.profiles import OutcomeProfile


def filter_geolocated(hits: DataFrame) -> DataFrame:
    """Keep hits that have both coordinates."""
    return hits.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def relabel_checkout(hits: DataFrame, order_screen: str = "checkout") -> DataFrame:
    """Any hit carrying a transaction id gets the order screen, whatever its own screen."""
    return hits.withColumn(
        "screen",
        F.when(F.col("transactionId").isNotNull(), F.lit(order_screen)).otherwise(F.col("screen")),
    )


def filter_funnel_screens(hits: DataFrame, screens: tuple[str, ...]) -> DataFrame:
    """Keep hits on the funnel screens, compared exactly (case and spaces count)."""
    return hits.where(F.col("screen").isin(*screens))


def stage_locations(hits: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """Start point fields on browsing screens, end point fields on the order screen.

    Under a profile with a range check, a point outside |lat| <= 90,
    |lon| <= 180 gives NULL start and end fields.
    """
    point_ok: Column = valid_point("lon", "lat") if profile.range_check else F.lit(True)
    is_start = F.col("screen").isin(*profile.start_screens) & point_ok
    is_end = F.col("screen").isin(*profile.end_screens) & point_ok
    return hits.select(
        "session",
        "hitNumber",
        "fullvisitorid",
        "transactionId",
        "application_type",
        "screen",
        F.when(is_start, F.col("lon")).alias("start_lon"),
        F.when(is_start, F.col("lat")).alias("start_lat"),
        F.when(is_end, F.col("lon")).alias("end_lon"),
        F.when(is_end, F.col("lat")).alias("end_lat"),
    )


def funnel_hits(pivoted: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """Geolocated funnel hits with start and end point fields (steps 1 to 4 above)."""
    located = relabel_checkout(filter_geolocated(pivoted), profile.order_screen)
    return stage_locations(filter_funnel_screens(located, profile.funnel_screens), profile)


def _first_point(lon: str, lat: str) -> Column:
    """The (lon, lat) of the lowest-hitNumber row where ``lon`` is set; NULL hitNumber sorts last."""
    ranked = F.struct(
        F.col("hitNumber").isNull().alias("no_hit"),
        F.col("hitNumber").alias("hitNumber"),
        F.col(lon).alias("lon"),
        F.col(lat).alias("lat"),
    )
    return F.min(F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), ranked))


def session_rollup(funnel: DataFrame, profile: OutcomeProfile) -> DataFrame:
    """One row per session with a funnel hit, its endpoints, distance and address change.

    Text-coordinate profiles parse the chosen texts only here; a text that is
    not a plain number leaves the distance NULL (and the flag false).
    """
    rolled = funnel.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.max("application_type").alias("application_type"),
        F.max("transactionId").alias("transactionId"),
        _first_point("start_lon", "start_lat").alias("s"),
        _first_point("end_lon", "end_lat").alias("e"),
    )
    if profile.numeric_coordinates:
        distance = point_distance_km("s", "e")
    else:
        distance = great_circle_km(*[parse_number(F.col(c)) for c in ("s.lon", "s.lat", "e.lon", "e.lat")])
    return rolled.select(
        "session",
        "fullvisitorid",
        "application_type",
        "transactionId",
        F.col("s.lon").alias("start_lon"),
        F.col("s.lat").alias("start_lat"),
        F.col("e.lon").alias("end_lon"),
        F.col("e.lat").alias("end_lat"),
        distance.alias("distance_km"),
        over_threshold(distance, profile.threshold_km).alias("address_changed"),
    )


def session_points(funnel: DataFrame) -> DataFrame:
    """Per session, the located funnel hits as a path ordered by hitNumber (NULL last).

    Only rows with a valid point count. The path is built per session, which
    is bounded by the hits of one visit.
    """
    located = funnel.select(
        "session",
        "fullvisitorid",
        "hitNumber",
        "screen",
        F.coalesce("start_lon", "end_lon").alias("lon"),
        F.coalesce("start_lat", "end_lat").alias("lat"),
    ).where(valid_point("lon", "lat"))
    grouped = located.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("hitNumber").isNull().alias("no_hit"),
                    "hitNumber",
                    "screen",
                    "lon",
                    "lat",
                )
            )
        ).alias("p"),
    )
    path = F.transform(
        F.col("p"),
        lambda x: F.struct(
            x["hitNumber"].alias("hitNumber"),
            x["screen"].alias("screen"),
            x["lon"].alias("lon"),
            x["lat"].alias("lat"),
        ),
    )
    return grouped.select(
        "session", "fullvisitorid", path.alias("path"), F.size("p").cast("long").alias("points")
    )
