"""Column expressions for text, dates, keys, addresses, CSV and HTML."""
