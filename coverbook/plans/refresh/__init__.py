"""Incremental refresh of stored tables, recomputing and rewriting only what each load affects.

Writes are idempotent: every load has a label, and a table skips labels it has already applied. Each
job writes the table it reads from last, so an interrupted load can be completed by rerunning it.
"""
