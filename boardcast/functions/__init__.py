"""Column expressions for dates, text, numbers, JSON values and recommendation rules."""
