-- Standard time is five hours behind UTC, and so is a local time that never occurs.
WITH tried AS (
    SELECT location, datetime_hourly, energy, [
        instant
        FOR instant IN [datetime_hourly + INTERVAL 4 HOUR, datetime_hourly + INTERVAL 5 HOUR]
        IF clock <> 'standard'
            AND timezone('America/New_York', timezone('UTC', instant)) = datetime_hourly
    ] AS instants
    FROM clean_readings JOIN clocks USING (location)
    WHERE datetime_hourly IS NOT NULL AND energy IS NOT NULL
), settled AS (
    SELECT location, energy, 1 / greatest(len(instants), 1) AS weight,
           unnest(if(len(instants) = 0, [datetime_hourly + INTERVAL 5 HOUR], instants)) AS utc_time
    FROM tried
)
SELECT location, date_trunc('hour', utc_time) AS utc_hour,
       sum(energy * weight) / sum(weight) AS energy, sum(weight) AS n_loads
FROM settled
GROUP BY ALL
