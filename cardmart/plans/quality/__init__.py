"""Data quality checks for keys, columns, dates and measures."""
