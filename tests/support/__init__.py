"""Shared test helpers: sessions, comparisons, edge-case tables and brute-force reference implementations."""
