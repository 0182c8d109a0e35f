"""Named queries over a folder of fleet tables.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``car_sightings.parquet``, ``poll_payloads.parquet``, ``car_status.parquet``
and ``service_areas.parquet``, and returns a DataFrame.  Queries that write
(jobs and sinks) put their files in a fresh folder under the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as AN
from ..operators import annotate as A
from ..operators import areas as AR
from ..operators import fleet as FL
from ..operators import layout as LY
from ..operators import movement as M
from ..operators import sightings as S
from ..operators import stops as ST
from ..operators.compare import one_sided_rows
from ..operators.forecast import demand_forecast as demand
from ..operators.graph import cell_flow_rank as _cell_flow_rank
from ..operators.publish import map_tiles, public_release
from ..operators.spots import clean_trips as trips_between_spots
from ..operators.spots import parking_spots as spots
from ..operators.supply import cell_stockouts as stockouts
from ..schemas import CAR_SIGHTINGS
from ..session import apply_recommended_conf, scratch_dir
from ..sources import feed as FD
from ..sources import sinks as SK
from ..sources import snapshots as SN
from ..sources.compaction import compact_snapshots as compact
from ..sources.tables import read_table
from . import jobs as J

# ------------------------------------------------------------------ inputs


def _raw(spark: SparkSession, root: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, root, "car_sightings", CAR_SIGHTINGS)


def _sightings(spark, root) -> DataFrame:
    return S.sightings(_raw(spark, root))


def _trips_ls(spark, root) -> DataFrame:
    return ST.trips_last_seen(_sightings(spark, root))


def _annotated(spark, root) -> DataFrame:
    return A.annotate(_trips_ls(spark, root))


def _origins(spark, root) -> DataFrame:
    return A.trip_origins(_annotated(spark, root))


def _layer(spark, root) -> DataFrame:
    return LY.data_layer(_origins(spark, root))


def _change_ext(spark, root) -> DataFrame:
    return M.trips_from_starts(M.position_starts(_sightings(spark, root)))


def _areas(spark, root) -> DataFrame:
    return read_table(spark, root, "service_areas")


def _payloads(spark, root) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, root, "poll_payloads")


# ------------------------------------------------------------------ sightings


def parse_observed_at(spark, root):
    """Valid sightings with their local timestamp; the others go to a quarantine table."""
    raw = _raw(spark, root)
    J.write_quarantine(raw, f"{scratch_dir(spark, 'parse')}/quarantine")
    return S.parse_observed_at(raw)


def coerce_timestamp(spark, root):
    """Every row with its local timestamp or null."""
    return S.coerce_timestamp(_raw(spark, root))


def quarantine_bad_sightings(spark, root):
    """Every row with the first failed check (clean and quarantine tables written)."""
    return J.quarantine_job(_raw(spark, root), scratch_dir(spark, "quarantine"))


# ------------------------------------------------------------------ last-seen trips


def last_seen(spark, root):
    """Latest sighting time per plate and exact position."""
    return ST.last_seen(_sightings(spark, root))


def rank_stops(spark, root):
    """Stops numbered per plate by last sighting."""
    return ST.rank_stops(ST.last_seen(_sightings(spark, root)))


def trips_last_seen(spark, root):
    """Consecutive stops of each plate paired into trips."""
    return _trips_ls(spark, root)


def trips_last_seen_float(spark, root):
    """Last-seen trips with coordinates compared as 32-bit floats."""
    return ST.trips_last_seen(_sightings(spark, root), coord_type="float")


def sort_trips(spark, root):
    """Last-seen trips in output order."""
    return ST.sort_trips(_trips_ls(spark, root))


def trips_last_seen_job(spark, root):
    """Flagship job: quarantine, trips, sorted Parquet table."""
    return J.trips_last_seen_job(_raw(spark, root), scratch_dir(spark, "trips-last-seen"))


def trips_table_sink(spark, root):
    """Last-seen trips saved as a named Parquet table and read back."""
    return SK.save_table(_trips_ls(spark, root), "saved_trips", scratch_dir(spark, "trips-table"))


# ------------------------------------------------------------------ change trips


def flag_movement(spark, root):
    """Every sighting classed new, parked or moved."""
    return M.flag_movement(_sightings(spark, root)).select(
        "source_file", "line_no", "plate", "observed_at", "movement")


def trips_on_change(spark, root):
    """Trips by position change with energy and distance."""
    return _change_ext(spark, root).select(*M.CHANGE_TRIP_COLUMNS)


def trip_distance(spark, root):
    """Great-circle distance of every change trip."""
    return _change_ext(spark, root).select("plate", "from_lat", "from_lon", "to_lat", "to_lon",
                                           "distance_km")


def vehicle_state(spark, root):
    """Current origin and latest time per plate."""
    return M.vehicle_state(_sightings(spark, root)).select(*M_STATE)


M_STATE = ["plate", "from_lat", "from_lon", "from_energylevel", "from_date", "from_time",
           "last_observed_at"]


def trips_on_change_job(spark, root):
    """Job: quarantine, change trips and final state tables."""
    return J.trips_on_change_job(_raw(spark, root), scratch_dir(spark, "trips-on-change"))


def trips_incremental(spark, root):
    """Change trips continuing from the saved vehicle state."""
    state = read_table(spark, root, "car_status")
    return J.trips_incremental_job(_raw(spark, root), state, scratch_dir(spark, "incremental"))


def state_merge(spark, root):
    """Saved state upserted with newly computed state."""
    state = read_table(spark, root, "car_status")
    return J.state_merge_job(_raw(spark, root), state, scratch_dir(spark, "state-merge")).select(*M_STATE)


def stop_dwell_times(spark, root):
    """Every parked run with first and last sighting."""
    return M.stop_dwell_times(_sightings(spark, root))


def charging_sessions(spark, root):
    """Parked runs during which energy rose."""
    return M.charging_sessions(_sightings(spark, root))


def jitter_trips(spark, root):
    """Change trips shorter than 10 m."""
    return AN.jitter_trips(_change_ext(spark, root))


def energy_use_per_trip(spark, root):
    """Energy used per km of change trips."""
    return AN.energy_use_per_trip(_change_ext(spark, root))


def energy_per_km_fit(spark, root):
    """Least-squares energy drop per km, per area."""
    return AN.energy_per_km_fit(_change_ext(spark, root))


def trip_durations(spark, root):
    """Duration and speed of every change trip."""
    return AN.trip_durations(M.trips_from_starts(M.position_starts(_sightings(spark, root), origin_time="last_seen")))


def demand_forecast(spark, root):
    """Hourly departures per area for the last full week, predicted from earlier weeks."""
    return demand(_sightings(spark, root))


def vehicle_daily_usage(spark, root):
    """Trips, distance and energy per plate and day."""
    return AN.vehicle_daily_usage(_change_ext(spark, root))


def od_cell_matrix(spark, root):
    """Origin-destination cell matrix per part of day."""
    return AN.od_cell_matrix(_change_ext(spark, root))


def cell_flow_rank(spark, root):
    """PageRank of cells in the trip-flow graph."""
    return _cell_flow_rank(_change_ext(spark, root))


def approx_trip_distance_quantiles(spark, root):
    """Approximate distance quantiles per area and part of day."""
    return AN.approx_trip_distance_quantiles(_change_ext(spark, root))


def approx_dwell_quantiles(spark, root):
    """Approximate dwell quantiles per area and arrival hour."""
    return AN.approx_dwell_quantiles(M.parked_runs(_sightings(spark, root)))


def trip_definition_diff(spark, root):
    """Trip counts of both definitions per plate and day."""
    s = _sightings(spark, root)
    ext = M.trips_from_starts(M.position_starts(s))
    return AN.trip_definition_diff(ST.trips_last_seen(s), ext)


# ------------------------------------------------------------------ annotations


def bin_time(spark, root):
    """8-hour bin of each trip's origin time."""
    return A.bin_time(_trips_ls(spark, root)).select("plate", "lat1", "long1", "time1", "binned_time")


def bin_label(spark, root):
    """Text label of each trip's 8-hour bin."""
    return A.bin_label(A.bin_time(_trips_ls(spark, root))).select("plate", "lat1", "long1",
                                                                  "binned_day_time")


def day_period(spark, root):
    """Part of day of each trip's origin time."""
    return A.day_period(_trips_ls(spark, root)).select("plate", "lat1", "long1", "day_period")


def day_labels(spark, root):
    """Day label and padded day label of each trip's bin."""
    return A.day_labels(A.bin_time(_trips_ls(spark, root))).select(
        "plate", "lat1", "long1", "day_label", "day_period_label")


def time_annotations(spark, root):
    """Distinct time-annotation rows."""
    return A.time_annotations(_annotated(spark, root))


def trip_origins(spark, root):
    """Labelled origin point of every trip."""
    return _origins(spark, root)


def exclude_days(spark, root):
    """Trip origins without the partial first and last days."""
    return A.exclude_days(_origins(spark, root))


def daily_summary(spark, root):
    """Trip count and mean origin time per day label."""
    return A.daily_summary(A.exclude_days(_origins(spark, root))).select(
        "day_label", "average_time", "count")


def annotate_trips(spark, root):
    """Job: trip-origin and time-annotation layers written as CSV."""
    out = scratch_dir(spark, "annotate")
    trips = J.trips_last_seen_job(_raw(spark, root), out)
    return J.annotate_trips_job(trips, out)


def hourly_departures(spark, root):
    """Departures by weekday and hour."""
    return AN.hourly_departures(_trips_ls(spark, root))


def departure_hotspots(spark, root):
    """Top ten origin cells per day label."""
    return AN.departure_hotspots(_origins(spark, root))


# ------------------------------------------------------------------ layout


def _summary(spark, root):
    return A.daily_summary(A.exclude_days(_origins(spark, root)))


def spread_x(spark, root):
    """Daily series spread from west to east."""
    return LY.spread_x(_summary(spark, root)).select("day_label", "average_time", "count", "longitude")


def scale_y(spark, root):
    """Daily counts scaled from south to north."""
    return LY.scale_y(_summary(spark, root)).select("day_label", "average_time", "count", "latitude")


def data_layer(spark, root):
    """Daily trip counts as map points."""
    return _layer(spark, root)


def series_extent(spark, root):
    """Extent of the data layer."""
    return LY.series_extent(_layer(spark, root))


def x_ticks(spark, root):
    """Horizontal axis ticks."""
    return LY.x_ticks(_layer(spark, root))


def y_ticks(spark, root):
    """Vertical axis tick positions."""
    return LY.y_ticks(LY.series_extent(_layer(spark, root)))


def level_means(spark, root):
    """Mean count per latitude level."""
    return LY.level_means(_layer(spark, root))


def nearest_value_join(spark, root):
    """Ticks labelled with the nearest level's mean count."""
    layer = _layer(spark, root)
    ticks = LY.y_ticks(LY.series_extent(layer)).select("longitude", "latitude")
    return LY.nearest_value_join(ticks, LY.level_means(layer))


def axis_lines(spark, root):
    """Axis-line layer."""
    return LY.axis_lines(LY.series_extent(_layer(spark, root)))


def axis_ticks(spark, root):
    """Axis-tick layer."""
    return LY.axis_ticks(_layer(spark, root)).select("longitude", "latitude", "label")


def map_layers_job(spark, root):
    """Job: all five map layers written from one run; returns the data layer."""
    return J.map_layers_job(_raw(spark, root), scratch_dir(spark, "map-layers"))


def layers_sink(spark, root):
    """The data layer written as CSV and read back as text."""
    out = scratch_dir(spark, "layers")
    trips = SK.save_table(_trips_ls(spark, root), "layer_trips", f"{out}/trips")
    annotated = A.annotate(trips)
    layer = LY.data_layer(A.trip_origins(annotated))
    SK.layers_sink({"data_layer": layer,
                    "time_annotations": A.time_annotations(annotated),
                    "trip_origins": A.trip_origins(annotated),
                    "axis_lines": LY.axis_lines(LY.series_extent(layer)),
                    "axis_ticks": LY.axis_ticks(layer).select("longitude", "latitude", "label")},
                   out, formats={"data_layer": SK.DATA_LAYER_TIME_FORMAT})
    cols = ["day_label", "average_time", "count", "longitude", "latitude", "trips_dummy_variable"]
    return SK.read_layer_text(spark, f"{out}/data_layer", cols)


def daily_summary_by_area(spark, root):
    """Daily trips and mean origin time per service area."""
    return AR.daily_summary_by_area(_sightings(spark, root), _areas(spark, root))


def data_layer_by_area(spark, root):
    """Data layer per area in the area's rectangle."""
    areas = _areas(spark, root)
    return AR.data_layer_by_area(AR.daily_summary_by_area(_sightings(spark, root), areas), areas)


def axis_ticks_by_area(spark, root):
    """Labelled vertical ticks per area."""
    areas = _areas(spark, root)
    layer = AR.data_layer_by_area(AR.daily_summary_by_area(_sightings(spark, root), areas), areas)
    return AR.axis_ticks_by_area(layer)


def trips_on_change_by_area(spark, root):
    """Change trips detected separately in each service area."""
    return AR.area_change_trips(_sightings(spark, root))


def data_layer_by_plate(spark, root):
    """Per-vehicle daily series in one rectangle."""
    return AR.data_layer_by_plate(_origins(spark, root))


# ------------------------------------------------------------------ fleet reports


def sighting_quality_report(spark, root):
    """Daily data-quality counts per area."""
    return FL.sighting_quality_report(_raw(spark, root))


def missed_polls(spark, root):
    """Gaps in each area's poll sequence."""
    return FL.missed_polls(_raw(spark, root))


def late_files(spark, root):
    """Snapshot files that landed late."""
    return FL.late_files(_raw(spark, root))


def last_known_positions(spark, root):
    """Latest valid sighting per plate."""
    return FL.last_known_positions(_sightings(spark, root))


def daily_fleet_size(spark, root):
    """Vehicles, plates and peak availability per area and day."""
    return FL.daily_fleet_size(_sightings(spark, root))


def approx_daily_active_vehicles(spark, root):
    """Approximate distinct vehicles per area and day."""
    return FL.approx_daily_active_vehicles(_sightings(spark, root))


def plate_id_conflicts(spark, root):
    """Plates with several ids and ids with several plates."""
    return FL.plate_id_conflicts(_raw(spark, root))


def parking_spots(spark, root):
    """The physical parking spot of every position."""
    return spots(_sightings(spark, root))


def clean_trips(spark, root):
    """Trips between parking spots, saved as a table."""
    return SK.save_table(trips_between_spots(_sightings(spark, root)), "clean_trips", scratch_dir(spark, "clean-trips"))


def public_trip_release(spark, root):
    """Flows shared by five vehicles or more, written as CSV for anyone to use."""
    return SK.save_csv(public_release(A.bin_time(_trips_ls(spark, root))), f"{scratch_dir(spark, 'release')}/flows")


def trip_map_tiles(spark, root):
    """Trip origins per map tile at every zoom level, written as CSV."""
    return SK.save_csv(map_tiles(A.bin_time(_trips_ls(spark, root))), f"{scratch_dir(spark, 'tiles')}/tiles")


def cell_stockouts(spark, root):
    """Periods in which a grid cell had no vehicle."""
    return stockouts(_raw(spark, root))


def fleet_availability_per_poll(spark, root):
    """Available vehicles and mean energy per poll."""
    return FL.fleet_availability_per_poll(_sightings(spark, root))


# ------------------------------------------------------------------ files and feed


def snapshot_export(spark, root):
    """The sightings table exported to CSV and read back."""
    return J.snapshot_export_job(_raw(spark, root), scratch_dir(spark, "export"))


def snapshot_sink(spark, root):
    """Snapshot rows written per area and minute, twice-loaded files rewritten."""
    raw = _raw(spark, root)
    out = scratch_dir(spark, "snapshot-sink")
    first_load = raw.dropDuplicates(["source_file", "line_no"])
    SN.snapshot_sink(first_load, out)
    repeated = (raw.groupBy("source_file", "line_no").count().filter(F.col("count") > 1)
                .select("source_file").distinct())
    second_load = first_load.join(repeated, on="source_file", how="left_semi")
    SN.snapshot_sink(second_load, out)
    return SN.read_snapshot_sink(spark, out)


def feed_parse(spark, root):
    """Decoded feed elements of every valid payload; the others are listed in a table of bad payloads."""
    payloads = _payloads(spark, root)
    FD.bad_payloads(payloads).write.parquet(f"{scratch_dir(spark, 'feed')}/bad_payloads")
    return FD.feed_parse(payloads)


def feed_flatten(spark, root):
    """Flat columns of every decoded feed element."""
    return FD.feed_flatten(FD.feed_parse(_payloads(spark, root)))


def stamp_local_time(spark, root):
    """Local poll date and time text of every payload."""
    return FD.stamp_local_time(_payloads(spark, root), _areas(spark, root))


def ingest_feed_payloads(spark, root):
    """Job: payloads to one snapshot file per area and poll minute."""
    return J.ingest_feed_payloads_job(_payloads(spark, root), _areas(spark, root),
                                      scratch_dir(spark, "ingest"))


def feed_to_trips_job(spark, root):
    """Job: feed pages to snapshot files, trips and vehicle state; files archived."""
    state = read_table(spark, root, "car_status")
    return J.feed_to_trips_job(_payloads(spark, root), _areas(spark, root), state, scratch_dir(spark, "feed-to-trips"))


def feed_snapshot_audit(spark, root):
    """Vehicle readings that only the archived feed or only the snapshot files hold."""
    archive, areas = read_table(spark, root, "feed_archive"), _areas(spark, root)
    landed = _raw(spark, root).join(FD.polled_files(archive, areas), on="source_file", how="left_semi")
    columns = ["source_file", "id", "plate", "lat", "lon", "energyLevel"]
    rows = [df.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("lat", "lon")})
            for df in (FD.snapshot_rows(archive, areas), landed)]
    return one_sided_rows(*rows, columns, ("feed", "landed"))


def compact_snapshots(spark, root):
    """Job: all snapshot rows in one table by area and day."""
    return compact(_raw(spark, root), scratch_dir(spark, "compacted"))
