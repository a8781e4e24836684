"""Cleanse the staged base and PR feeds into tables of valid policies, and log the rejected rows."""
