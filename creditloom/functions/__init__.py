"""Column expressions and helpers for converting array columns to NumPy."""
