"""Finance reports: tax totals and reconciliation of the base and PR feeds."""
