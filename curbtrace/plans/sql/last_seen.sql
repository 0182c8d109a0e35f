-- last_seen: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL)
SELECT plate, lat, lon, max(observed_at) AS last_time FROM sightings GROUP BY plate, lat, lon
