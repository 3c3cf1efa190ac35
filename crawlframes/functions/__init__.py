"""Column expressions and their row-level helpers."""
