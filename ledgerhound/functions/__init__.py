"""Column expressions: exact arithmetic, field parsing, classification metrics and text statistics."""
