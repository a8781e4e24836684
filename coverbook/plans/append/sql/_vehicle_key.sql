CASE WHEN coalesce($1, $2) IS NOT NULL THEN concat($1, '_', $2) END
