"""Trips by position change, vehicle state and parked runs.

Each plate's valid sightings are walked in sighting order (``observed_at``,
``source_file``, ``line_no``).  The first sighting is ``new`` and becomes the
vehicle's origin; a later one is ``parked`` when both coordinates equal the
origin's exactly and ``moved`` otherwise (a null coordinate never equals
anything).  A moved sighting replaces the origin and yields a trip from the
origin's first sighting, so the origin keeps its first time and energy while
the vehicle stays parked.

Since a parked sighting repeats the origin's position, "equals the origin"
is the same as "equals the previous sighting", which an ordered window
computes.  The windows are split by plate *and* time segment so that one
huge plate (the feed's placeholder plate) does not land in a single task;
see ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.timeparse import local_timestamp, ntz_micros
from .sightings import SIGHTING_ORDER
from .walk import starts, walk


def flag_movement(sightings: DataFrame, keys=("plate",), segment_hours: int = 1) -> DataFrame:
    """Every sighting with ``movement`` (new, parked, moved), ``is_start``,
    ``start_before`` and ``run_start`` (see ``walk``)."""
    return walk(sightings, keys, segment_hours)


def starts_from_flags(flagged: DataFrame, keys=("plate",), origin_time: str = "first_seen") -> DataFrame:
    """The sightings at which vehicles were first seen at a position, with the trip that took them there.

    These few rows hold all trips (``movement`` is moved) and the current
    position of each vehicle (its last row), so jobs that need both keep them
    and walk the sightings once.

    A trip's from time is when the vehicle was first seen at the origin or,
    with ``origin_time="last_seen"``, when it was last seen there; energy is
    that of the first sighting either way.
    """
    o = "start_before"
    left = {"first_seen": o, "last_seen": "seen_before"}[origin_time]
    left_at = {"first_seen": F.col(f"{o}.observed_at"),
               "last_seen": local_timestamp(f"{left}.retrieved_datestamp", f"{left}.retrieved_timestamp")}[origin_time]
    return flagged.filter(F.col("is_start")).select(
        *keys, "movement",
        F.col(f"{o}.lat").alias("from_lat"), F.col(f"{o}.lon").alias("from_lon"),
        F.col(f"{left}.retrieved_datestamp").alias("from_date"),
        F.col(f"{left}.retrieved_timestamp").alias("from_time"),
        F.col(f"{o}.energyLevel").alias("from_energylevel"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
        F.col("retrieved_datestamp").alias("to_date"), F.col("retrieved_timestamp").alias("to_time"),
        F.col("energyLevel").alias("to_energylevel"),
        haversine_km(F.col(f"{o}.lat"), F.col(f"{o}.lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
        left_at.alias("from_observed_at"),
        F.col("observed_at").alias("to_observed_at"),
        F.col(f"{o}.source_file").alias("from_source_file"),
        F.col("source_file").alias("to_source_file"),
        F.col("line_no").alias("to_line_no"),
    )


def position_starts(sightings: DataFrame, keys=("plate",), origin_time: str = "first_seen", segment_hours: int = 6) -> DataFrame:
    """``starts_from_flags`` straight from sightings, without flagging those of parked vehicles."""
    found = starts(sightings, keys, segment_hours, seen_before=origin_time == "last_seen")
    return starts_from_flags(found, keys, origin_time)


def trips_from_starts(starts: DataFrame) -> DataFrame:
    """The trips among ``starts_from_flags``: one per ``moved`` sighting, from the latest start before it.

    Carries ``to_source_file``, ``from_observed_at``/``to_observed_at`` and
    ``from_source_file`` for downstream reports; ``change_trips`` drops them.
    """
    return starts.filter(F.col("movement") == "moved").drop("movement", "to_line_no")


def change_trips_from_flags(flagged: DataFrame, keys=("plate",), origin_time: str = "first_seen") -> DataFrame:
    """Change trips from walked sightings (see ``trips_from_starts``)."""
    return trips_from_starts(starts_from_flags(flagged, keys, origin_time))


def state_from_starts(starts: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Per plate, the first sighting at its current position and ``last_observed_at`` from ``last_seen``."""
    origin = F.struct("to_lat", "to_lon", "to_energylevel", "to_date", "to_time")
    order = F.struct("to_observed_at", "to_source_file", "to_line_no")
    now = starts.groupBy("plate").agg(F.max_by(origin, order).alias("o"))
    return now.join(last_seen, on="plate", how="left").select(
        "plate", F.col("o.to_lat").alias("from_lat"), F.col("o.to_lon").alias("from_lon"),
        F.col("o.to_energylevel").alias("from_energylevel"), F.col("o.to_date").alias("from_date"),
        F.col("o.to_time").alias("from_time"), "last_observed_at")


CHANGE_TRIP_COLUMNS = ["plate", "from_lat", "from_lon", "from_date", "from_time", "from_energylevel",
                       "to_lat", "to_lon", "to_date", "to_time", "to_energylevel", "distance_km"]


def change_trips(sightings: DataFrame, segment_hours: int = 6, origin_time: str = "first_seen") -> DataFrame:
    """Trips by position change, with energy at both ends and distance."""
    found = position_starts(sightings, origin_time=origin_time, segment_hours=segment_hours)
    return trips_from_starts(found).select(*CHANGE_TRIP_COLUMNS)


def state_from_flags(flagged: DataFrame, keys=("plate",)) -> DataFrame:
    """Per plate, the first sighting at its current position and its latest time.

    A single aggregate: ``max_by`` over start rows only (the ordering is null
    on parked rows, which ``max_by`` skips) and ``max`` over all rows, so the
    partial aggregation runs before the shuffle.
    """
    origin = F.struct(F.col("lat"), F.col("lon"), F.col("energyLevel"),
                      F.col("retrieved_datestamp"), F.col("retrieved_timestamp"))
    order = F.when(F.col("is_start"), F.struct(*[F.col(c) for c in SIGHTING_ORDER]))
    agg = flagged.groupBy(*keys).agg(F.max_by(origin, order).alias("_o"),
                                     F.max("observed_at").alias("last_observed_at"))
    return agg.select(*keys,
                      F.col("_o.lat").alias("from_lat"), F.col("_o.lon").alias("from_lon"),
                      F.col("_o.energyLevel").alias("from_energylevel"),
                      F.col("_o.retrieved_datestamp").alias("from_date"),
                      F.col("_o.retrieved_timestamp").alias("from_time"),
                      "last_observed_at")


def vehicle_state(sightings: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Current state per plate (never evicted)."""
    return state_from_flags(flag_movement(sightings, segment_hours=segment_hours))


def _run_groups(flagged: DataFrame) -> DataFrame:
    """Rows grouped by run: the run's start order key identifies it."""
    run_key = F.struct(F.col("run_start.observed_at"), F.col("run_start.source_file"),
                       F.col("run_start.line_no"))
    return flagged.withColumn("_run", run_key)


def parked_runs(sightings: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Every parked run with its first and last sighting and dwell time.

    Carries ``first_source_file`` (the run's first sighting's file) for area
    reports; ``stop_dwell_times`` drops it.
    """
    runs = _run_groups(flag_movement(sightings, segment_hours=segment_hours))
    agg = runs.groupBy("plate", "_run").agg(
        F.first("run_start.lat").alias("lat"), F.first("run_start.lon").alias("lon"),
        F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"))
    first_seen = F.col("_run.observed_at")
    # Exact repeats of a sighting with a null coordinate are each their own
    # one-row run (null never equals, so nothing parks behind them) but share
    # a run key; split such groups back into single-sighting runs.
    single = F.col("lat").isNull() | F.col("lon").isNull()
    agg = (agg.withColumn("_copies", F.when(single, F.col("sightings")).otherwise(F.lit(1)))
           .withColumn("sightings", F.when(single, F.lit(1).cast("bigint")).otherwise(F.col("sightings")))
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
           .drop("_copy", "_copies"))
    return agg.select(
        "plate", "lat", "lon", first_seen.alias("first_seen"), "last_seen", "sightings",
        ((ntz_micros("last_seen") - ntz_micros(first_seen)) / F.lit(60000000.0)).alias("dwell_minutes"),
        F.col("_run.source_file").alias("first_source_file"))


def stop_dwell_times(sightings: DataFrame, segment_hours: int = 1) -> DataFrame:
    return parked_runs(sightings, segment_hours).drop("first_source_file")


def charging_sessions(sightings: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Parked runs whose largest valid energy (0-100) exceeds the first valid one."""
    runs = _run_groups(flag_movement(sightings, segment_hours=segment_hours))
    energy = F.col("energyLevel")
    counted = energy.isNotNull() & (energy >= 0) & (energy <= 100)
    order = F.when(counted, F.struct(*[F.col(c) for c in SIGHTING_ORDER]))
    agg = runs.groupBy("plate", "_run").agg(
        F.first("run_start.lat").alias("lat"), F.first("run_start.lon").alias("lon"),
        F.min_by(energy, order).alias("start_energy"),
        F.max(F.when(counted, energy)).alias("peak_energy"))
    return (agg.filter(F.col("peak_energy") > F.col("start_energy"))
            .select("plate", "lat", "lon", F.col("_run.observed_at").alias("first_seen"),
                    "start_energy", "peak_energy",
                    (F.col("peak_energy") - F.col("start_energy")).alias("gained")))


# ---------------------------------------------------------------- incremental


def state_time(state: DataFrame):
    """When a saved state was last advanced: its last time, else its origin time."""
    origin_time = local_timestamp("from_date", "from_time")
    if "last_observed_at" in state.columns:
        return F.coalesce(F.col("last_observed_at"), origin_time)
    return origin_time


def seeded_sightings(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """New sightings after each plate's state time, with the state as a seed row.

    The seed is a synthetic first sighting at the saved origin (its position,
    energy and date/time text) that sorts before every kept sighting.  Rows at
    or before the state time were consumed by an earlier run and are dropped.
    """
    st = state.select(
        "plate", state_time(state).alias("_state_time"),
        F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon"),
        F.col("from_energylevel").alias("energyLevel"),
        F.col("from_date").alias("retrieved_datestamp"),
        F.col("from_time").alias("retrieved_timestamp"))
    cols = ["source_file", "line_no", "plate", "lat", "lon", "energyLevel",
            "retrieved_datestamp", "retrieved_timestamp", "observed_at"]
    kept = (sightings.select(*cols)
            .join(st.select("plate", "_state_time"), on="plate", how="left")
            .filter(F.col("_state_time").isNull() | (F.col("observed_at") > F.col("_state_time")))
            .drop("_state_time")
            .withColumn("_seed", F.lit(False)))
    seeds = st.select(
        F.lit("").alias("source_file"), F.lit(0).alias("line_no"), "plate",
        F.nanvl("lat", F.lit(None).cast("double")).alias("lat"),
        F.nanvl("lon", F.lit(None).cast("double")).alias("lon"),
        "energyLevel", "retrieved_datestamp", "retrieved_timestamp",
        F.col("_state_time").alias("observed_at"), F.lit(True).alias("_seed"))
    return kept.unionByName(seeds)


def incremental_starts(sightings: DataFrame, state: DataFrame, segment_hours: int = 6) -> tuple[DataFrame, DataFrame]:
    """Continue the walk from saved state.

    Returns the starts (see ``starts_from_flags``; the first sighting of a
    plate is compared with its saved origin) and the latest new sighting time
    per plate, null for plates that were not seen again.
    """
    seeded = seeded_sightings(sightings, state)
    found = position_starts(seeded, segment_hours=segment_hours)
    last_seen = seeded.groupBy("plate").agg(F.max(F.when(~F.col("_seed"), F.col("observed_at"))).alias("last_observed_at"))
    return found, last_seen


def merge_state(old_state: DataFrame, advanced_state: DataFrame) -> DataFrame:
    """Upsert by plate: plates with new sightings take the advanced state,
    the others keep their saved values (``last_observed_at`` null if absent)."""
    adv = advanced_state.filter(F.col("last_observed_at").isNotNull())
    old = old_state
    if "last_observed_at" not in old.columns:
        old = old.withColumn("last_observed_at", F.lit(None).cast("timestamp_ntz"))
    kept = old.select(*adv.columns).join(adv.select("plate"), on="plate", how="left_anti")
    return adv.unionByName(kept)
