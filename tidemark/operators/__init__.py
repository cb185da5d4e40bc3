"""Operators over stored time-series tables and raw DataFrames."""
