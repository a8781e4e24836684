"""Load workbooks and CSV extracts into staging tables."""
