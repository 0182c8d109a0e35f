"""Batch jobs: operators chained with their sinks.

Each job takes input DataFrames and an output folder, writes its tables,
and returns the main result read back from storage.  Intermediate results
that several outputs share (trips for the map layers) are written once and
read back, which also cuts the lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import annotate as A
from ..operators import layout as LY
from ..operators import movement as M
from ..operators.compare import corrected, corrections
from ..operators.sightings import invalid_time_rows, rejection_reason, sightings
from ..operators.stops import trips_last_seen
from ..schemas import CAR_SIGHTINGS
from ..session import checkpoint_root
from ..sources import feed as FD
from ..sources import sinks as SK
from ..sources import snapshots as SN
from ..sources.tables import if_present, read_if_present


def _parquet(df: DataFrame, path: str, sort_by=None) -> DataFrame:
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Rows whose date or time text does not parse, with file and line."""
    invalid_time_rows(raw).write.mode("overwrite").parquet(path)


def trips_last_seen_job(raw: DataFrame, out_root: str, table_name: str = "trips_last_seen",
                        coord_type: str = "double") -> DataFrame:
    """Snapshot rows to the last-seen trips table, sorted by plate and time1.

    Invalid rows go to ``<out_root>/quarantine``; trips are saved as the
    Parquet table ``table_name`` at ``<out_root>/trips``.
    """
    write_quarantine(raw, os.path.join(out_root, "quarantine"))
    trips = trips_last_seen(sightings(raw), coord_type=coord_type)
    return SK.save_table(trips, table_name, os.path.join(out_root, "trips"),
                         sort_by=["plate", "time1", "lat1", "long1"])


def trips_on_change_job(raw: DataFrame, out_root: str, origin_time: str = "first_seen") -> DataFrame:
    """Snapshot rows to change trips and the final vehicle state (no prior state)."""
    write_quarantine(raw, os.path.join(out_root, "quarantine"))
    seen = sightings(raw)
    starts = _kept(M.position_starts(seen, origin_time=origin_time))
    trips_out = _parquet(M.trips_from_starts(starts).select(*M.CHANGE_TRIP_COLUMNS), os.path.join(out_root, "trips"))
    last_seen = seen.groupBy("plate").agg(F.max("observed_at").alias("last_observed_at"))
    write_state_version(M.state_from_starts(starts, last_seen), os.path.join(out_root, "state"))
    return trips_out


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for several outputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# ------------------------------------------------------------------ state


def new_version(spark: SparkSession, state_root: str) -> str:
    """A name for a version that sorts after all that are logged under ``state_root``."""
    newest = _newest_version(spark, state_root)
    number = int(newest.split("-")[1]) + 1 if newest else 1
    return f"v-{number:015d}-{uuid.uuid4().hex[:8]}"


def _newest_version(spark: SparkSession, state_root: str) -> str | None:
    log = read_if_present(spark, os.path.join(state_root, "_versions"))
    return None if log is None else log.agg(F.max("version")).first()[0]


def write_state_version(state: DataFrame, state_root: str, name: str | None = None) -> str:
    """Write a new complete version of the state table; returns its path.

    Versions are folders ``v-<number>-<id>``.  After a version's write has
    committed, one row naming it is appended to the version log
    ``<state_root>/_versions``; readers take the newest logged version.  So
    replacing the state is atomic for readers, and a failed write leaves the
    previous version current.
    """
    name = name or new_version(state.sparkSession, state_root)
    path = os.path.join(state_root, name)
    state.write.mode("errorifexists").parquet(path)
    spark = state.sparkSession
    (spark.createDataFrame([(name,)], "version string").coalesce(1)
     .write.mode("append").parquet(os.path.join(state_root, "_versions")))
    return path


def read_current_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The newest committed state version under ``state_root``, or None."""
    newest = _newest_version(spark, state_root)
    return None if newest is None else spark.read.parquet(os.path.join(state_root, newest))


def trips_incremental_job(raw: DataFrame, saved_state: DataFrame, out_root: str) -> DataFrame:
    """Continue from saved state: add this run's trips, upsert state by plate.

    Both are written under one new version, the trips to
    ``<out_root>/trips/<version>``, and published together when the version is
    logged.  A run that fails before that leaves nothing that readers see, so
    it can be repeated.  Returns the trips of all published runs.
    """
    starts, last_seen = M.incremental_starts(sightings(raw), saved_state)
    starts = _kept(starts)
    state_root = os.path.join(out_root, "state")
    version = new_version(raw.sparkSession, state_root)
    M.trips_from_starts(starts).select(*M.CHANGE_TRIP_COLUMNS).write.parquet(os.path.join(out_root, "trips", version))
    write_state_version(M.merge_state(saved_state, M.state_from_starts(starts, last_seen)), state_root, version)
    return read_published_trips(raw.sparkSession, out_root)


def read_published_trips(spark: SparkSession, out_root: str) -> DataFrame:
    """Trips of all incremental runs under ``out_root`` that were completed."""
    versions = spark.read.parquet(os.path.join(out_root, "state", "_versions")).collect()
    return spark.read.parquet(*(os.path.join(out_root, "trips", v.version) for v in versions))


def state_merge_job(raw: DataFrame, saved_state: DataFrame, out_root: str) -> DataFrame:
    """Upsert newly computed state into the saved state; returns the new version."""
    advanced = M.state_from_starts(*M.incremental_starts(sightings(raw), saved_state))
    path = write_state_version(M.merge_state(saved_state, advanced), os.path.join(out_root, "state"))
    return raw.sparkSession.read.parquet(path)


def correct_streamed_trips_job(streamed: DataFrame, raw: DataFrame, out_root: str) -> DataFrame:
    """Repair trips that a stream got wrong because files landed late.

    Compares the streamed trips with those of all snapshot rows, saves the
    repaired table to ``<out_root>/trips`` and returns the corrections: trips to
    withdraw and trips to add, one row per copy.
    """
    same = [c for c in M.CHANGE_TRIP_COLUMNS if c != "distance_km"]
    changes = _parquet(corrections(streamed, M.change_trips(sightings(raw)), same), os.path.join(out_root, "corrections"))
    corrected(streamed, changes, same).write.mode("overwrite").parquet(os.path.join(out_root, "trips"))
    return changes


# ------------------------------------------------------------------ quality


def quarantine_job(raw: DataFrame, out_root: str) -> DataFrame:
    """Split rows into ``clean`` and ``quarantine`` tables; returns all verdicts."""
    verdicts = raw.withColumn("reason", rejection_reason())
    verdicts = _parquet(verdicts, os.path.join(out_root, "_verdicts"))
    verdicts.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(out_root, "quarantine"))
    verdicts.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        os.path.join(out_root, "clean"))
    return verdicts.select("source_file", "line_no", "plate", "reason")


# ------------------------------------------------------------------ map layers


def annotate_trips_job(trips: DataFrame, out_root: str, anchor=A.LABEL_ANCHOR) -> DataFrame:
    """Write the time-annotation and trip-origin layers; returns the origins."""
    annotated = A.annotate(trips, anchor)
    SK.layers_sink({"time_annotations": A.time_annotations(annotated),
                    "trip_origins": A.trip_origins(annotated)}, out_root)
    return A.trip_origins(annotated)


def map_layers_job(raw: DataFrame, out_root: str, box=None, exclude=A.DEFAULT_EXCLUDED_DAYS,
                   anchor=A.LABEL_ANCHOR) -> DataFrame:
    """Trips to the five map layers, from one batch run.

    Trips are computed once and saved (``<out_root>/trips``); every layer
    reads the saved table.  Returns the data layer.
    """
    trips = trips_last_seen_job(raw, out_root, table_name="map_trips")
    annotated = A.annotate(trips, anchor)
    origins = A.trip_origins(annotated)
    layer = _parquet(LY.data_layer(origins, box, exclude), os.path.join(out_root, "_data_layer"))
    extent = LY.series_extent(layer)
    SK.layers_sink({
        "time_annotations": A.time_annotations(annotated),
        "trip_origins": origins,
        "data_layer": layer,
        "axis_lines": LY.axis_lines(extent),
        "axis_ticks": LY.axis_ticks(layer).select("longitude", "latitude", "label"),
    }, os.path.join(out_root, "layers"), formats={"data_layer": SK.DATA_LAYER_TIME_FORMAT})
    return layer


# ------------------------------------------------------------------ feed


def ingest_feed_payloads_job(payloads: DataFrame, areas: DataFrame, out_root: str) -> DataFrame:
    """Landed payloads to snapshot files, one per area and local poll minute.

    Bad payloads go to ``<out_root>/quarantine``; files to ``<out_root>/inbox``.
    Returns the snapshot rows read back from the files.
    """
    FD.bad_payloads(payloads).write.mode("overwrite").parquet(os.path.join(out_root, "quarantine"))
    rows = FD.snapshot_rows(payloads, areas)
    SN.snapshot_sink(rows, out_root)
    return SN.read_snapshot_sink(payloads.sparkSession, out_root).select(*FD.INGEST_COLUMNS)


def feed_to_trips_job(payloads: DataFrame, areas: DataFrame, first_state: DataFrame, out_root: str) -> DataFrame:
    """Landed feed pages to trips: write snapshot files, detect trips from them, archive them.

    Takes the pages of whole polls, oldest polls first over several runs.
    ``first_state`` is the vehicle state before the first run; later runs
    continue from the state under ``out_root``.  Steps:

    1. Unreadable pages go to ``quarantine``, the others to snapshot files in ``inbox``.
    2. Trips and vehicle state come from all files in ``inbox`` and are
       published together, by one row of the version log.
    3. The files that were read move to ``archive``.

    A run that stops anywhere can be repeated.  Before the trips are published
    nothing counts and the files are written anew; afterwards the state knows
    the sightings of files still in ``inbox``, so they give no trip again.
    A file that another program lands meanwhile waits for the next run.
    Returns the trips of all runs.
    """
    spark = payloads.sparkSession
    state_root = os.path.join(out_root, "state")
    FD.bad_payloads(payloads).write.parquet(os.path.join(out_root, "quarantine", new_version(spark, state_root)))
    SN.snapshot_sink(FD.snapshot_rows(payloads, areas), out_root)
    raw = if_present(lambda: SN.landed_sightings(spark, os.path.join(out_root, "inbox")))
    if raw is None:
        raw = spark.createDataFrame([], CAR_SIGHTINGS)
    trips = trips_incremental_job(raw, read_current_state(spark, state_root) or first_state, out_root)
    SN.archive_files(spark, raw.inputFiles(), os.path.join(out_root, "archive"))
    return trips


def snapshot_export_job(table: DataFrame, path: str) -> DataFrame:
    """Export a table as headed CSV, read it back and check the row count."""
    written = SN.export_csv(table, path)
    back = SN.read_export(table.sparkSession, path, table.schema)
    expected = table.count()
    if written != expected:
        raise RuntimeError(f"export wrote {written} rows, expected {expected}")
    return back
