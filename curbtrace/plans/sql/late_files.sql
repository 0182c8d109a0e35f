-- late_files: reference result in DuckDB SQL over the fleet tables.
WITH f AS (
  SELECT source_file, min(file_landed_at) AS landed_at, count(*) AS rows,
         timezone('America/Los_Angeles', any_value(TRY_CAST(regexp_replace(regexp_extract(source_file, 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$', 0), 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv', '\1-\2-\3 \4:\5:00') AS TIMESTAMP))) AS poll_at
  FROM car_sightings GROUP BY source_file)
SELECT source_file, poll_at, landed_at,
       CAST(floor(date_diff('microseconds', poll_at, landed_at) / 60000000) AS BIGINT) AS delay_minutes, rows
FROM f WHERE date_diff('microseconds', poll_at, landed_at) > 15 * 60000000
