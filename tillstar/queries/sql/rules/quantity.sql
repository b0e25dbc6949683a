TRY_CAST(trunc(TRY_CAST(coalesce(@number($cell), '1') AS DOUBLE)) AS INTEGER)
