"""Keeping the warehouse outcome table current while export rows keep arriving.

A session's outcome depends on all of its rows, which can arrive over several
batches (late rows, midnight splits). The store keeps, per batch, the
hit-level partial maxima of that batch's rows (one row per session and hit
number, the first step of the outcome pipeline), partitioned by the session's
visit date so that a batch reads back only the days it touches. ``max`` can be merged in any
order and any grouping, so the partials of all batches so far, reduced once
more with ``max``, equal the pivot over all rows so far. For the sessions a
batch touches, the outcome rows are recomputed from those merged partials and
written under the batch id; a session's current rows are those of the last
batch that touched it (a batch that leaves it unqualified yields none).

Every write replaces exactly one ``batch_id`` partition, so replaying a batch
after a failure rewrites the same files: nothing is lost or doubled.

After some batches, all that is known so far is written anew as one version of the store, and later batches are
kept beside it. So what a batch has to read depends on its sessions' days, not on how many batches came before.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import session_key, utc_date_from_epoch_seconds, utc_date_from_timestamp
from journeys.operators.funnel import funnel_hits, session_rollup
from journeys.operators.outcomes import WAREHOUSE_COLUMNS, outcome_rows
from journeys.operators.pivot import pivot_hits
from journeys.profiles import WAREHOUSE
from journeys.sources.sinks import overwrite_partitions, write_table
from journeys.sources.tables import backend_orders, session_export
from journeys.sources.versions import VersionedTable, subfolders
from journeys.streaming.common import job_dir, path_exists, read_stream

from journeys.plans.outcomes import WAREHOUSE_CTES_SQL

#: Batches that are kept beside a version before the next is written.
BATCHES_PER_VERSION = 24
OUTCOME_COLUMNS = ("session",) + WAREHOUSE_COLUMNS
_PARTIAL_COLUMNS = ("fullvisitorid", "transactionId", "application_type", "screen", "lon", "lat")

_STORED = {
    "touched": "session string, visit_date date",
    "partials": "session string, hitNumber bigint, fullvisitorid string, transactionId string, application_type string, "
    "screen string, lon double, lat double, visit_date date",
    "outcomes": "session string, fullvisitorid string, order_placed boolean, order_delivered boolean, "
    "application_type string, address_changed boolean",
}


class OutcomeStore:
    """Partial state and outcome rows under ``root``: the latest version, and the batches that came after it."""

    def __init__(self, spark: SparkSession, root: str, batches_per_version: int = BATCHES_PER_VERSION):
        self.spark = spark
        self.versions = VersionedTable(spark, f"{root.rstrip('/')}/versions")
        self.first = f"{root.rstrip('/')}/first"
        self.batches_per_version = batches_per_version

    @property
    def folder(self) -> str:
        """Folder of the current version, with its batches; ``first`` holds those before any version."""
        return self.versions.current() or self.first

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return None
        schema = _STORED[name.removeprefix("new_")] + (", batch_id bigint" if name.startswith("new_") else "")
        return self.spark.read.schema(schema).parquet(path)  # also where batches have left no rows

    def _partials(self, before: int) -> DataFrame:
        """Partial maxima of the version and of its batches up to ``before``, not yet merged."""
        new = self._read("new_partials").where(F.col("batch_id") <= before).drop("batch_id")
        old = self._read("partials")
        return new if old is None else old.unionByName(new)

    def apply_batch(self, rows: DataFrame, batch_id: int, orders: DataFrame) -> None:
        """Fold ``rows`` (export rows) in as batch ``batch_id`` and refresh the touched sessions.

        Partials are stored by the UTC date of the session's visit start (part
        of its key) and by batch. Refreshing reads only the dates the batch
        touches, usually one to three days, not the whole history.
        """
        # Batches before this one are complete and never replayed, so they can become a version.
        if len(subfolders(self.spark, f"{self.folder}/new_touched")) > self.batches_per_version:
            self.compact(batch_id - 1)
        folder = self.folder
        bid = F.lit(int(batch_id)).cast("long").alias("batch_id")
        touched = (
            rows.select(
                session_key().alias("session"),
                utc_date_from_epoch_seconds("visitStartTime").alias("visit_date"),
            )
            .where(F.col("session").isNotNull())
            .distinct()
        )
        overwrite_partitions(touched.select("session", "visit_date", bid), f"{folder}/new_touched", ["batch_id"])
        keys = self._read("new_touched").where(F.col("batch_id") == batch_id)
        partials = pivot_hits(rows, WAREHOUSE).join(keys.select("session", "visit_date"), "session")
        by_date = partials.select("*", bid).hint("rebalance", "visit_date")  # a few files a date, not one of each task
        overwrite_partitions(by_date, f"{folder}/new_partials", ["visit_date", "batch_id"])

        # The dates are a short list (the days this batch's sessions started on).
        dates = [r[0] for r in keys.select("visit_date").distinct().collect()]
        stored = self._partials(batch_id).where(F.col("visit_date").isin(dates))
        merged = (
            stored.join(keys.select("session"), "session", "left_semi")
            .groupBy("session", "hitNumber")
            .agg(*[F.max(c).alias(c) for c in _PARTIAL_COLUMNS])
        )
        rollup = session_rollup(funnel_hits(merged, WAREHOUSE), WAREHOUSE)
        fresh = outcome_rows(rollup, orders, WAREHOUSE).select(*OUTCOME_COLUMNS, bid)
        overwrite_partitions(fresh, f"{folder}/new_outcomes", ["batch_id"])

    def compact(self, through: int) -> None:
        """Write all partials and outcomes up to batch ``through`` as a new version, which readers switch to at once."""
        partials = self._partials(through).groupBy("visit_date", "session", "hitNumber")
        partials = partials.agg(*[F.max(c).alias(c) for c in _PARTIAL_COLUMNS]).hint("rebalance", "visit_date")
        outcomes = self.current(through)

        def write(folder: str) -> None:
            write_table(partials, f"{folder}/partials", partition_by=["visit_date"])
            write_table(outcomes, f"{folder}/outcomes")

        self.versions.publish(write)

    def current(self, through: int | None = None) -> DataFrame:
        """The outcome table: each session's rows from the last batch that touched it, up to ``through``."""
        touched, old = self._read("new_touched"), self._read("outcomes")
        if touched is None:
            return self.spark.createDataFrame([], _STORED["outcomes"]) if old is None else old
        if through is not None:
            touched = touched.where(F.col("batch_id") <= through)
        latest = touched.groupBy("session").agg(F.max("batch_id").alias("batch_id"))
        found = self._read("new_outcomes").join(latest, ["session", "batch_id"], "inner").select(*OUTCOME_COLUMNS)
        return found if old is None else found.unionByName(old.join(latest, "session", "left_anti"))


def run_incremental(
    spark: SparkSession,
    folder: str,
    root: str,
    through_day: str | None = None,
    days_per_run: int | None = None,
) -> DataFrame:
    """Take the export days not yet taken (up to ``through_day``, ``YYYY-MM-DD``) as one run.

    Export days are UTC dates of ``exportTime``, taken in date order. With
    ``days_per_run`` a run takes at most that many of the earliest pending
    days, so a long backlog is worked off in bounded batches by repeated
    runs. The days a run takes are recorded only after its outcome rows are
    written, with the run's number; a run stopped midway is redone under the
    same number, which rewrites the same partitions. The latest day of the export can still
    grow: it is taken, but recorded only once there is a later one, so each run until then
    takes it anew, which changes nothing for rows taken before. Returns the current
    outcome table.
    """
    sessions = session_export(spark, folder)
    day = utc_date_from_timestamp("exportTime")
    done_path = f"{root.rstrip('/')}/days_done"
    done = spark.read.parquet(done_path) if path_exists(spark, done_path) else None
    latest = sessions.agg(F.max(day)).first()[0]
    pending = sessions.select(day.alias("day")).distinct()
    if through_day is not None:
        pending = pending.where(F.col("day") <= F.lit(through_day).cast("date"))
    if done is not None:
        pending = pending.join(done.select("day"), "day", "left_anti")
    # The list of export days is small (one entry per day), so it is brought
    # to the driver to number the run and record it.
    ordered = pending.orderBy("day")
    if days_per_run is not None:
        ordered = ordered.limit(int(days_per_run))
    days = [r["day"] for r in ordered.collect()]
    store = OutcomeStore(spark, root)
    if not days:
        return store.current()
    run = 1 + (done.agg(F.max("run")).first()[0] if done is not None else 0)  # of a run that recorded no day, the same again
    # The range of export times reaches the Parquet scan; the list of days does not.
    first, after = (F.lit(str(d)).cast("timestamp_ntz") for d in (min(days), max(days) + dt.timedelta(days=1)))
    in_range = (F.col("exportTime") >= first) & (F.col("exportTime") < after)
    rows = sessions.where(in_range & day.isin(days))
    store.apply_batch(rows, run, backend_orders(spark, folder))
    over = [(d, run) for d in days if d < latest]
    if over:
        spark.createDataFrame(over, "day date, run long").write.mode("append").parquet(done_path)
    return store.current()


def session_outcomes_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the incremental outcome table for ``folder`` up to date and return it.

    State lives below the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``).
    """
    root = job_dir(spark, "session_outcomes_incremental", folder)
    return run_incremental(spark, folder, root)


def start_streaming_outcomes(
    spark: SparkSession,
    folder: str,
    root: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming job: export rows in, per-session outcome rows replaced as rows arrive.

    ``foreachBatch`` hands each micro-batch to :class:`OutcomeStore` with
    the batch id Spark records in the checkpoint, so a restart replays
    unfinished batches under the same id.
    """
    store = OutcomeStore(spark, f"{root}/store")
    orders = backend_orders(spark, folder)

    def fold(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.apply_batch(batch, batch_id, orders)

    writer = (
        read_stream(spark, folder, "session_export", max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store


def streaming_session_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming outcome job over everything available and return the outcome table."""
    query, store = start_streaming_outcomes(spark, folder, job_dir(spark, "streaming_session_outcomes", folder))
    query.awaitTermination()
    return store.current()


#: The table both jobs converge to: warehouse outcome rows with their session key.
SESSION_OUTCOMES_INCREMENTAL_SQL = f"""{WAREHOUSE_CTES_SQL}
SELECT r.session, r.fullvisitorid, r.transactionId IS NOT NULL AS order_placed,
       coalesce(b.status_id = 24 AND b.geopointDropoff IS NOT NULL, false) AS order_delivered,
       r.application_type, coalesce(r.distance_km > 2, false) AS address_changed
FROM srollup r LEFT JOIN backend_orders b ON b.frontendOrderId = r.transactionId
"""
