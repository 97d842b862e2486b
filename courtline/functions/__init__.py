"""Column expressions: numbers, text and HTML extraction."""
