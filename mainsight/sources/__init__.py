"""I/O for input tables, manually maintained sheets, job outputs and scratch space."""
