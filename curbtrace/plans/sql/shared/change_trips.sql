-- Trips by position change.
lagged AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, row_number() OVER w AS rn
  FROM sightings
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
)
