SELECT z.location, datetime_hourly, z.lmp, hub.lmp AS nema_lmp, z.lmp - hub.lmp AS spread
FROM winners z JOIN winners hub USING (datetime_hourly)
WHERE hub.location = 'NEMA' AND z.location <> 'NEMA' AND spread IS NOT NULL
