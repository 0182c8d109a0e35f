-- coerce_timestamp: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL)
SELECT source_file, line_no, plate, observed_at FROM valid
