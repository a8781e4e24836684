CASE WHEN regexp_matches($1, '^\d{4}-') THEN ${date: $1}
     WHEN regexp_full_match($1, '[A-Za-z]{3}(['' ]\d\d|-\d{4})') AND NOT contains($1, '0000')
     THEN try_strptime($1, ['%b''%y', '%b %y', '%b-%Y'])
END::DATE
