-- state_merge: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
st AS (
  SELECT plate, from_lat, from_lon, from_energylevel, from_date, from_time,
         CASE WHEN (regexp_full_match(from_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') OR regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
                   AND regexp_full_match(from_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND substr(from_time, 1, 2) <= '23' AND substr(from_time, 4, 2) <= '59' AND substr(from_time, 7, 2) <= '59'
              THEN TRY_CAST(replace(from_date, '/', '-') || ' ' || from_time AS TIMESTAMP) END AS state_time
  FROM car_status),
seeded AS (
  SELECT s.source_file, s.line_no, s.plate, s.lat, s.lon, s.energyLevel, s.retrieved_datestamp, s.retrieved_timestamp,
         s.observed_at, false AS seed
  FROM sightings s LEFT JOIN st USING (plate)
  WHERE st.state_time IS NULL OR s.observed_at > st.state_time
  UNION ALL
  SELECT '' AS source_file, 0 AS line_no, plate,
         CASE WHEN isnan(from_lat) THEN NULL ELSE from_lat END, CASE WHEN isnan(from_lon) THEN NULL ELSE from_lon END,
         from_energylevel, from_date, from_time, state_time, true AS seed
  FROM st),
lagged AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, row_number() OVER w AS rn
  FROM seeded
  WINDOW w AS (PARTITION BY plate ORDER BY observed_at NULLS FIRST, source_file, line_no)
),
flagged AS (
  SELECT *, CASE WHEN rn = 1 THEN 'new'
                 WHEN lat = plat AND lon = plon THEN 'parked'
                 ELSE 'moved' END AS movement
  FROM lagged
),
starts AS (
  SELECT *, lag(lat) OVER s AS o_lat, lag(lon) OVER s AS o_lon,
            lag(retrieved_datestamp) OVER s AS o_date, lag(retrieved_timestamp) OVER s AS o_time,
            lag(energyLevel) OVER s AS o_energy, lag(observed_at) OVER s AS o_observed_at,
            lag(source_file) OVER s AS o_source_file
  FROM flagged WHERE movement <> 'parked'
  WINDOW s AS (PARTITION BY plate ORDER BY observed_at NULLS FIRST, source_file, line_no)
),
change AS (
  SELECT plate, o_lat AS from_lat, o_lon AS from_lon, o_date AS from_date, o_time AS from_time,
         o_energy AS from_energylevel, lat AS to_lat, lon AS to_lon,
         retrieved_datestamp AS to_date, retrieved_timestamp AS to_time, energyLevel AS to_energylevel,
         2 * 6371.0 * atan2(sqrt(ha), sqrt(1 - ha)) AS distance_km,
         o_observed_at AS from_observed_at, observed_at AS to_observed_at, source_file AS to_source_file
  FROM (
    SELECT *, CASE WHEN h > 1 THEN 1.0 ELSE h END AS ha FROM (
      SELECT *, pow(sin((radians(lat) - radians(o_lat)) / 2), 2)
                + cos(radians(o_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(o_lon)) / 2), 2) AS h
      FROM starts WHERE movement = 'moved'))
),
adv AS (
  SELECT plate, s.o.lat AS from_lat, s.o.lon AS from_lon, s.o.energyLevel AS from_energylevel,
         s.o.d AS from_date, s.o.t AS from_time, last_observed_at
  FROM (SELECT plate,
               arg_max({'lat': lat, 'lon': lon, 'energyLevel': energyLevel, 'd': retrieved_datestamp, 't': retrieved_timestamp},
                       (observed_at, source_file, line_no)) FILTER (WHERE movement <> 'parked') AS o,
               max(observed_at) FILTER (WHERE NOT seed) AS last_observed_at
        FROM flagged GROUP BY plate) s
  WHERE last_observed_at IS NOT NULL)
SELECT * FROM adv
UNION ALL
SELECT plate, from_lat, from_lon, from_energylevel, from_date, from_time, CAST(NULL AS TIMESTAMP) AS last_observed_at
FROM car_status WHERE plate NOT IN (SELECT plate FROM adv)
