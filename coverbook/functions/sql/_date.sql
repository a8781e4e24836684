CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}')
      AND NOT contains($1, '0000')
     THEN try_strptime($1, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y',
                            '%m-%d-%Y', '%d-%m-%Y'])
END
