"""Column expressions: time, text and request parsing helpers."""
