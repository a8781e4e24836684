"""Structured Streaming jobs that process feed files as they arrive.

These feeds accept arbitrarily late data, so a watermark can't be used to evict state. Per-row state
is therefore kept in versioned tables rather than in the state store, where it would grow without
bound and a hot key would have to fit in a single task. Writes are labelled by batch to make them
idempotent, so replaying a batch after a restart doesn't create duplicates.
"""
