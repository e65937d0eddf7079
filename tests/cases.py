"""Builders for small hand-written session exports used by the tests.

Every visitor, hit and order built here is made up for the tests.
"""

from __future__ import annotations

from journeys.schemas import BACKEND_ORDERS, SESSION_EXPORT

START = 1700000000


def hit(number, screen=None, d18=None, d19=None, tx=None, extra=(), time=None, dims=None):
    """One hit; ``screen``, ``d18`` and ``d19`` become dimensions 11, 18 and 19 when given."""
    if dims is None:
        dims = []
        if screen is not None:
            dims.append((11, screen))
        if d18 is not None:
            dims.append((18, d18))
        if d19 is not None:
            dims.append((19, d19))
        dims.extend(extra)
    return (number, time, True, tx, dims)


def session_row(visitor, hits, start=START, time_on_site=None, os_name="iOS", date=None, export=None):
    return (visitor, start, 1, start, date or "20231114", time_on_site, os_name, None, None, hits, export)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSION_EXPORT)


def orders_df(spark, rows):
    """Backend rows from ``(frontendOrderId, status_id, geopointDropoff)``; ids are numbered."""
    full = [(i + 1, fid, status, drop, None) for i, (fid, status, drop) in enumerate(rows)]
    return spark.createDataFrame(full, BACKEND_ORDERS)
