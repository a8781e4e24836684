"""I/O for input tables, file formats, versioned tables and scratch storage."""
