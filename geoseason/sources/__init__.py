"""I/O for input tables, export files, result files, saved models and scratch storage."""
