-- cell_stockouts: reference result in DuckDB SQL over the fleet tables.
-- Every cell is checked in every poll of its area; runs of polls without a vehicle are numbered by those with one.
WITH rows AS (
  SELECT source_file, regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code,
         strptime(regexp_extract(source_file, 'fleet_(.{16})\.csv$', 1), '%Y_%m_%d_%H_%M') AS minute,
         CASE WHEN NOT isnan(lat) AND NOT isnan(lon) THEN CAST(floor(lat / 0.01) AS BIGINT) END AS cell_lat,
         CASE WHEN NOT isnan(lat) AND NOT isnan(lon) THEN CAST(floor(lon / 0.01) AS BIGINT) END AS cell_lon
  FROM car_sightings
),
polls AS (SELECT DISTINCT area_code, minute FROM rows),
served AS (SELECT DISTINCT area_code, minute, cell_lat, cell_lon FROM rows WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL),
cells AS (SELECT DISTINCT area_code, cell_lat, cell_lon FROM served),
grid AS (
  SELECT c.*, p.minute, s.minute IS NOT NULL AS has_vehicle,
         count(s.minute) OVER (PARTITION BY c.area_code, c.cell_lat, c.cell_lon ORDER BY p.minute) AS visits
  FROM cells c JOIN polls p USING (area_code)
  LEFT JOIN served s ON s.area_code = c.area_code AND s.cell_lat = c.cell_lat AND s.cell_lon = c.cell_lon AND s.minute = p.minute
),
stretches AS (
  SELECT area_code, cell_lat, cell_lon, visits, min(minute) AS last_available, count(*) - 1 AS polls
  FROM grid WHERE visits > 0 GROUP BY ALL
)
SELECT a.area_code, a.cell_lat, a.cell_lon, a.last_available, b.last_available AS next_available, a.polls
FROM stretches a JOIN stretches b ON a.area_code = b.area_code AND a.cell_lat = b.cell_lat AND a.cell_lon = b.cell_lon AND b.visits = a.visits + 1
WHERE a.polls > 0
