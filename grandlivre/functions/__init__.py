"""Column expressions for labels, amounts and dates."""
