"""Column expressions for dates, locations, numbers, text and deterministic random values."""
