"""Column expressions for parsing, rounding, scoring, commissions and call metrics."""
