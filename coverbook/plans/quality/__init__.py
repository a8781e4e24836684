"""Profiles and audits that surface data quality issues in the feeds before jobs process them."""
