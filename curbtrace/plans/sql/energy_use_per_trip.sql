-- energy_use_per_trip: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips}
SELECT plate, from_date, from_time, to_date, to_time, distance_km,
       from_energylevel - to_energylevel AS energy_drop,
       (from_energylevel - to_energylevel) / distance_km AS drop_per_km
FROM change
WHERE from_energylevel BETWEEN 0 AND 100 AND to_energylevel BETWEEN 0 AND 100 AND distance_km > CAST(0.1 AS DOUBLE)
