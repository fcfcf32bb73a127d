"""I/O for tables with explicit schemas, delivered files, versioned outputs and scratch space."""
