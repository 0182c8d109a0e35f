-- trips_on_change: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips}
SELECT plate, from_lat, from_lon, from_date, from_time, from_energylevel, to_lat, to_lon, to_date, to_time, to_energylevel, distance_km FROM change
