"""Column expressions for money, text, dates and printed numbers."""
