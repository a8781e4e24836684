"""Column expressions: cleaning, parsing, date arithmetic, keys, ordering and similarity."""
