TRY_CAST(round(TRY_CAST(@money_number($cell) AS DECIMAL(38, 24)), 2) AS DECIMAL(10, 2))
