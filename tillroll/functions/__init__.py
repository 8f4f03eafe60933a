"""Column expressions: CSV fields, numbers, file-name dates, amounts, names."""
