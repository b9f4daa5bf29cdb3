SELECT file_name, texts[1] AS location, times[1] AS datetime_hourly, times[2]::DATE AS day, hour,
       measures[1] AS energy, measures[2] AS energy_normalized, measures[3] AS t_f,
       measures[4] AS lmp, measures[5] AS total_lmp
FROM export_verdicts
WHERE verdict = 'accepted'
