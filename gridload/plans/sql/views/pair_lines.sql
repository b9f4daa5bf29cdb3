SELECT grid_index, x,
       (SELECT intercept + slope * x FROM zone_lines WHERE location = 'VT') AS vt_fit,
       (SELECT intercept + slope * x FROM zone_lines WHERE location = 'NEMA') AS nema_fit
FROM temperature_grid
