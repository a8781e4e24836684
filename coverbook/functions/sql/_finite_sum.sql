coalesce(sum($1) FILTER (isfinite($1)), 0)
