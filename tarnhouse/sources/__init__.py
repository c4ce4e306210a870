"""Readers that load data from external systems into DataFrames."""
