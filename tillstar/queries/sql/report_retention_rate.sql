SELECT buyers, retained, printf('%.1f%%', coalesce(retained_percent, 0)) AS retention_rate FROM conditional_share
