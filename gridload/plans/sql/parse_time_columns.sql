SELECT file_name, texts[2] AS datetime_text, texts[3] AS day_text,
       times[1] AS datetime_hourly, times[2]::DATE AS day
FROM export_values
WHERE well_shaped
