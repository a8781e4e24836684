CASE WHEN ${is_decimal: $1} THEN try_cast($1 AS DOUBLE) END
