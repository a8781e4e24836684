(12 * (year($2) - year($1)) + month($2) - month($1))::INTEGER
