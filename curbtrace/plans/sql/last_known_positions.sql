-- last_known_positions: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL)
SELECT plate, v.id AS id, v.lat AS lat, v.lon AS lon, v.energyLevel AS energyLevel, v.observed_at AS observed_at
FROM (SELECT plate, arg_max({'id': id, 'lat': lat, 'lon': lon, 'energyLevel': energyLevel, 'observed_at': observed_at},
                            (observed_at, source_file, line_no)) AS v
      FROM sightings GROUP BY plate)
