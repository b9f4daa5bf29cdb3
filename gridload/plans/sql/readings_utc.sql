-- Both offsets of the zone are tried, and those kept that lead back to the local time.
WITH tried AS (
    SELECT *, [
        instant
        FOR instant IN [datetime_hourly + INTERVAL 4 HOUR, datetime_hourly + INTERVAL 5 HOUR]
        IF timezone('America/New_York', timezone('UTC', instant)) = datetime_hourly
    ] AS instants
    FROM clean_readings
)
SELECT * EXCLUDE (instants),
       unnest(if(len(instants) = 0, [datetime_hourly + INTERVAL 5 HOUR], instants)) AS utc_time,
       CASE WHEN datetime_hourly IS NULL THEN 'missing'
            ELSE ['skipped', 'normal', 'repeated'][len(instants) + 1] END AS clock_case,
       1 / greatest(len(instants), 1) AS weight
FROM tried
