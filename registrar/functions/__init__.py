"""Column expressions for the text, pattern and date rules the records follow."""
