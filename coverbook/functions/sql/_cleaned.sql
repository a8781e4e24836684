lower(regexp_replace($1, '[^A-Za-z0-9]', '', 'g'))
