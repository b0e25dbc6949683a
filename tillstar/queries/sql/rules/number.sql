CASE WHEN regexp_full_match(@strip($cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN @strip($cell) END
