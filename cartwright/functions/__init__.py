"""Column expressions for text, labels, JSON, money, time and network addresses."""
