SELECT location, datetime_hourly, energy FROM selected
