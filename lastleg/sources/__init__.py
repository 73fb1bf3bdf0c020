"""I/O for input datasets, landing folders, versioned tables and scratch space."""
