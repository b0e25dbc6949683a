CAST(year($cell) * 10000 + month($cell) * 100 + day($cell) AS INTEGER)
