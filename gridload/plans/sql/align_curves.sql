SELECT position, a.ldc_index, a.peak_fraction AS vt, b.peak_fraction AS nema
FROM curves a JOIN curves b USING (position)
WHERE a.location = 'VT' AND b.location = 'NEMA'
