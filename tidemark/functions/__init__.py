"""Column expressions: time buckets, partial-date periods, row rendering, random values."""
