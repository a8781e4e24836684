floor((epoch_us($2) - epoch_us($1)) / 86400000000)::INTEGER
