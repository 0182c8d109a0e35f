-- trip_durations: reference result in DuckDB SQL over the fleet tables.
-- The sighting before a moved one is the last at the old position, and has that position.
WITH {timed_rows},
steps AS (
  SELECT *, lag(lat) OVER w AS old_lat, lag(lon) OVER w AS old_lon, lag(observed_at) OVER w AS left_at, row_number() OVER w AS n
  FROM valid WHERE observed_at IS NOT NULL
  WINDOW w AS (PARTITION BY plate ORDER BY observed_at, source_file, line_no)
),
moves AS (
  SELECT *, (epoch_us(observed_at) - epoch_us(left_at)) / 60000000.0 AS minutes,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat - old_lat) / 2), 2)
           + cos(radians(old_lat)) * cos(radians(lat)) * pow(sin(radians(lon - old_lon) / 2), 2)))) AS km
  FROM steps WHERE n > 1 AND NOT coalesce(lat = old_lat AND lon = old_lon, false)
),
measured AS (SELECT *, CASE WHEN lat + lon + old_lat + old_lon IS NOT NULL THEN km END AS distance_km FROM moves)
SELECT plate, old_lat AS from_lat, old_lon AS from_lon, lat AS to_lat, lon AS to_lon, left_at, observed_at AS arrived_at,
       minutes, distance_km, CASE WHEN minutes <> 0 THEN distance_km / (minutes / 60) END AS km_per_hour
FROM measured
