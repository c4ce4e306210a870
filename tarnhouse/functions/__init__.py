"""Column expressions for object keys, numbers, timestamps, JSON, HTML, URLs and SQL types."""
