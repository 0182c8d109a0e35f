-- od_cell_matrix: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips}
SELECT CAST(floor(from_lat / CAST(0.01 AS DOUBLE)) AS BIGINT) AS from_cell_lat, CAST(floor(from_lon / CAST(0.01 AS DOUBLE)) AS BIGINT) AS from_cell_lon,
       CAST(floor(to_lat / CAST(0.01 AS DOUBLE)) AS BIGINT) AS to_cell_lat, CAST(floor(to_lon / CAST(0.01 AS DOUBLE)) AS BIGINT) AS to_cell_lon,
       CASE WHEN hour(from_observed_at) < 12 THEN 'Morning' WHEN hour(from_observed_at) < 18 THEN 'Afternoon' ELSE 'Night' END AS day_period,
       count(*) AS trips, avg(distance_km) AS mean_km
FROM change
WHERE from_lat IS NOT NULL AND from_lon IS NOT NULL AND to_lat IS NOT NULL AND to_lon IS NOT NULL
GROUP BY ALL
