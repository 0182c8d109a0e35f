-- vehicle_daily_usage: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips}
SELECT plate, CAST(to_observed_at AS DATE) AS trip_date, count(*) AS trips,
       coalesce(sum(distance_km), 0.0) AS total_km,
       CAST(coalesce(sum(CASE WHEN from_energylevel - to_energylevel > 0 THEN from_energylevel - to_energylevel END), 0) AS BIGINT) AS energy_used
FROM change GROUP BY plate, CAST(to_observed_at AS DATE)
