"""The two definitions of a session outcome.

The outcome pipeline exists in two variants that give different answers on
the same data, and both are in use:

``WAREHOUSE``
    The all-visitors report. Hits without custom dimensions vanish in the
    unnest; index 18 is longitude and 19 latitude; coordinates are parsed as
    numbers before the per-hit ``max``; a point outside the valid range is
    dropped; an order counts as delivered when its status is 24 and the
    backend has a drop-off point.

``LOOKUP``
    The per-visitor lookup. Hits without dimensions take part in the per-hit
    ``max``; index 18 is latitude and 19 longitude; coordinates stay text (so
    their ``max`` is by text order and junk survives) and are parsed only for
    the distance, without a range check; delivered means status 24 and a
    transaction id, ignoring the drop-off.

Everything else is shared: the funnel screens, the relabelling of hits that
carry a transaction as ``checkout``, the per-session rollup and the 2 km
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class OutcomeProfile:
    name: str
    #: Custom dimension index holding the screen name.
    screen_index: int
    #: Custom dimension index holding longitude.
    lon_index: int
    #: Custom dimension index holding latitude.
    lat_index: int
    #: Parse coordinates to numbers before the per-hit max (else keep text).
    numeric_coordinates: bool
    #: Keep hits whose customDimensions are NULL or empty in the per-hit max.
    keep_hits_without_dimensions: bool
    #: Drop start/end points outside |lat| <= 90, |lon| <= 180.
    range_check: bool
    #: ``"dropoff"``: status plus a drop-off point; ``"transaction"``: status plus a transaction id.
    delivered_rule: str
    delivered_status: int = 24
    threshold_km: float = 2.0
    start_screens: tuple[str, ...] = ("home", "shop_list")
    end_screens: tuple[str, ...] = ("checkout",)
    #: Screen given to any hit that carries a transaction id.
    order_screen: str = "checkout"
    #: Report order details (status, frontend and transaction ids) with the flags.
    order_details: bool = False

    @property
    def funnel_screens(self) -> tuple[str, ...]:
        return self.start_screens + self.end_screens


WAREHOUSE = OutcomeProfile(
    name="warehouse",
    screen_index=11,
    lon_index=18,
    lat_index=19,
    numeric_coordinates=True,
    keep_hits_without_dimensions=False,
    range_check=True,
    delivered_rule="dropoff",
)

LOOKUP = OutcomeProfile(
    name="lookup",
    screen_index=11,
    lon_index=19,
    lat_index=18,
    numeric_coordinates=False,
    keep_hits_without_dimensions=True,
    range_check=False,
    delivered_rule="transaction",
    order_details=True,
)
