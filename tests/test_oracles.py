"""Every query with reference SQL returns what DuckDB returns over the same tables."""

import pytest

from curbtrace.plans import catalog
from curbtrace.plans.oracles import queries_with_sql, reference_sql

from .conftest import assert_same_rows, duck

ORDERED = {"sort_trips", "x_ticks"}
# The repeated autumn hour maps to one instant per zone library; both pick
# the summer-time offset, so late files compare exactly.
NAMES = queries_with_sql()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables_dir, name):
    got = getattr(catalog, name)(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(reference_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in got], expected, ordered=name in ORDERED)


CORE_ODD = ["parse_observed_at", "quarantine_bad_sightings", "trips_on_change",
            "vehicle_state", "stop_dwell_times", "charging_sessions", "sighting_quality_report",
            "trips_incremental", "state_merge", "last_known_positions", "flag_movement", "daily_fleet_size", "fleet_availability_per_poll",
            "late_files", "missed_polls", "plate_id_conflicts", "trips_on_change_by_area", "trip_durations", "cell_stockouts"]
