"""Column expressions: text, type conversion, dates, money and geometry."""
