"""Column expressions for titles, ids, timestamps, JSON responses, delimited text and HTML."""
