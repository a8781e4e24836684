"""Approximate statistics for the policy book, computed from mergeable per-task sketches."""
