-- All rows with their local time (null if the text is no valid time) and NaN coordinates as nulls.
valid AS (
  SELECT source_file, file_landed_at, line_no, id, plate,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         energyLevel, retrieved_datestamp, retrieved_timestamp,
         CASE WHEN (regexp_full_match(retrieved_datestamp, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                    OR regexp_full_match(retrieved_datestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
                   AND regexp_full_match(retrieved_timestamp, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND substr(retrieved_timestamp, 1, 2) <= '23'
                   AND substr(retrieved_timestamp, 4, 2) <= '59'
                   AND substr(retrieved_timestamp, 7, 2) <= '59'
              THEN TRY_CAST(replace(retrieved_datestamp, '/', '-') || ' ' || retrieved_timestamp AS TIMESTAMP)
         END AS observed_at
  FROM car_sightings
)
