-- vehicle_state: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips}
SELECT plate, s.o.lat AS from_lat, s.o.lon AS from_lon, s.o.energyLevel AS from_energylevel,
       s.o.d AS from_date, s.o.t AS from_time, last_observed_at
FROM (SELECT plate,
             arg_max({'lat': lat, 'lon': lon, 'energyLevel': energyLevel, 'd': retrieved_datestamp, 't': retrieved_timestamp},
                     (observed_at, source_file, line_no)) FILTER (WHERE movement <> 'parked') AS o,
             max(observed_at) AS last_observed_at
      FROM flagged GROUP BY plate) s
