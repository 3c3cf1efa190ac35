"""I/O for input tables, HTTP, stored tables, exports and scratch space."""
