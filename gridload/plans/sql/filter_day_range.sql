SELECT * FROM selected
