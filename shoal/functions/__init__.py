"""Column expressions (codes, units, calendar rules) and statistical helpers."""
