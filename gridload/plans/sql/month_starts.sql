SELECT *, strftime(day, '%Y-%m-%d') AS label FROM clean_readings WHERE dayofmonth(day) = 1
