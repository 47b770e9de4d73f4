"""Column expressions: payload parsing, dates, measures and labels."""
