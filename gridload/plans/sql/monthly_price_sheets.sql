SELECT *
FROM (SELECT location, date_trunc('month', day)::DATE AS month, hour,
             strftime(day, 'd%d') AS label, lmp
      FROM cells
      WHERE lmp IS NOT NULL)
PIVOT (max(lmp) FOR label IN (
    'd01', 'd02', 'd03', 'd04', 'd05', 'd06', 'd07', 'd08', 'd09', 'd10', 'd11',
    'd12', 'd13', 'd14', 'd15', 'd16', 'd17', 'd18', 'd19', 'd20', 'd21', 'd22',
    'd23', 'd24', 'd25', 'd26', 'd27', 'd28', 'd29', 'd30', 'd31'))
