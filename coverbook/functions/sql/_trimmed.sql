regexp_replace($1, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')
