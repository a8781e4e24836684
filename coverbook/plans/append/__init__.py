"""Merge the two cleansed feeds: union them, repair identifiers and deduplicate."""
