"""Scalar column expressions used across the jobs.

Everything here builds native Spark ``Column`` expressions, so they stay
inside whole-stage code generation; there is no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, written out so that Java and RE2 regexes agree on it.
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"

# A plain decimal number, optionally signed and with an exponent.
# 'NaN', 'Infinity', '1,52' and 'abc1' do not match.
NUMBER_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_key(visitor: Column | str = "fullvisitorid", start: Column | str = "visitStartTime") -> Column:
    """Visitor id followed by the visit start as decimal text, with no separator.

    NULL when either part is NULL (``concat``, not ``concat_ws``). A visit split
    at midnight keeps its start time, so both of its rows share one key.
    """
    return F.concat(col_of(visitor), col_of(start).cast("string"))


# The same characters as a plain set, for trimming without a regex.
WHITESPACE_CHARS = " \t\n\r\f\x0b"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (``btrim``, cheaper than a regex)."""
    return F.btrim(col_of(text), F.lit(WHITESPACE_CHARS))


def parse_number(text: Column | str) -> Column:
    """Parse decimal text to double, or NULL unless the trimmed text is a plain number.

    The anchored pattern rejects junk such as 'NA', '1,52', 'abc1', 'NaN' or
    'Infinity' before the cast, so the cast itself can never fail or yield NaN.
    """
    trimmed = strip_whitespace(text)
    return F.when(trimmed.rlike(f"^{NUMBER_PATTERN}$"), trimmed.try_cast("double"))


def valid_point(lon: Column | str, lat: Column | str) -> Column:
    """Both coordinates present and inside |lon| <= 180, |lat| <= 90."""
    lon, lat = col_of(lon), col_of(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & (F.abs(lon) <= F.lit(180.0))
        & (F.abs(lat) <= F.lit(90.0))
    )


def great_circle_km(
    lon1: Column | str,
    lat1: Column | str,
    lon2: Column | str,
    lat2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance on a sphere, by the haversine formula.

    NULL if any coordinate is NULL or not finite, exactly 0 for equal points, and never NaN:
    the inner term is clamped into [0, 1] with ``when`` (``least`` would turn a
    NULL into 1 and a missing point into half the globe).
    """
    phi1, phi2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    d_phi = phi2 - phi1
    d_lambda = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    clamped = F.when(F.isnan(a), F.lit(None)).when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))


def geo_point(lon: Column | str, lat: Column | str) -> Column:
    """A ``struct<lon, lat>`` point, or NULL when either coordinate is missing or out of range."""
    return F.when(valid_point(lon, lat), F.struct(col_of(lon).alias("lon"), col_of(lat).alias("lat")))


def point_distance_km(a: Column | str, b: Column | str) -> Column:
    """Great-circle distance between two ``struct<lon, lat>`` points; NULL if either is NULL."""
    a, b = col_of(a), col_of(b)
    return great_circle_km(a["lon"], a["lat"], b["lon"], b["lat"])


def order_placed(transaction_id: Column | str = "transactionId") -> Column:
    """The session carries a transaction id; no backend match is needed."""
    return col_of(transaction_id).isNotNull()


def delivered_with_dropoff(
    status: Column | str = "status_id", dropoff: Column | str = "geopointDropoff", delivered_status: int = 24
) -> Column:
    """Delivered status and a drop-off point; never NULL."""
    return F.coalesce(col_of(status).eqNullSafe(delivered_status) & col_of(dropoff).isNotNull(), F.lit(False))


def delivered_by_status(
    status: Column | str = "status_id", transaction_id: Column | str = "transactionId", delivered_status: int = 24
) -> Column:
    """Delivered status on a session that has a transaction id; never NULL."""
    return F.coalesce(
        col_of(status).eqNullSafe(delivered_status) & col_of(transaction_id).isNotNull(), F.lit(False)
    )


def over_threshold(km: Column | str, threshold_km: float) -> Column:
    """``km > threshold``; a missing distance counts as false, never NULL."""
    return F.coalesce(col_of(km) > F.lit(float(threshold_km)), F.lit(False))


def _wkt_point_pattern() -> str:
    ws = WHITESPACE_CLASS
    return (
        f"(?i)^{ws}*POINT{ws}*\\({ws}*({NUMBER_PATTERN}){ws}+({NUMBER_PATTERN}){ws}*\\){ws}*$"
    )


#: ``POINT(x y)`` in any letter case, white space allowed around the
#: parentheses and between the numbers; group 1 is x, group 4 is y.
WKT_POINT_PATTERN = _wkt_point_pattern()


def wkt_point_lon(text: Column | str) -> Column:
    """Longitude (x) of a ``POINT(x y)`` text, NULL for anything else."""
    t = col_of(text)
    return F.when(
        t.rlike(WKT_POINT_PATTERN),
        F.regexp_extract(t, WKT_POINT_PATTERN, 1).try_cast("double"),
    )


def wkt_point_lat(text: Column | str) -> Column:
    """Latitude (y) of a ``POINT(x y)`` text, NULL for anything else."""
    t = col_of(text)
    return F.when(
        t.rlike(WKT_POINT_PATTERN),
        F.regexp_extract(t, WKT_POINT_PATTERN, 4).try_cast("double"),
    )


def utc_date_from_epoch_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / F.lit(86400)).cast("int"))


def utc_date_from_timestamp(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp (``timestamp_ntz``), whatever the session zone."""
    return F.to_date(col_of(ts))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall-clock timestamp (``timestamp_ntz``)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(ts))


def json_object(*columns: str, ignore_null_fields: bool = True) -> Column:
    """Compact JSON object of the named columns, in that order, with or without NULL fields."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": str(ignore_null_fields).lower()})
