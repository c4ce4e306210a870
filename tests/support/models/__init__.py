"""Brute-force reference implementations in plain Python. Each is named after its query, takes `Tables` and yields rows."""
