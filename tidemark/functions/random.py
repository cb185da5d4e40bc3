"""Reproducible random values per row, independent of partitioning.

``rand(seed)`` changes with the number of partitions; these functions instead
hash (seed, column name, row number), so any cluster layout and DuckDB give
the same values.  A value is the first 13 hex digits (52 bits) of the MD5 of
'<seed>:<name>:<x>', divided by 2**52: uniform on [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(1 << 52)


def uniform(x: Column, name: str, seed: int = 42) -> Column:
    """Uniform double on [0, 1) for row number ``x`` of column ``name``."""
    text = F.concat(F.lit(f"{seed}:{name}:"), x.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(TWO_POW_52)


def random_double(x: Column, name: str, seed: int = 42) -> Column:
    """A random double per row and per call site (``name``)."""
    return uniform(x, name, seed)


def random_symbol(x: Column, name: str, values: list[str], seed: int = 42) -> Column:
    """One of ``values`` per row, each equally likely."""
    u = uniform(x, name, seed)
    index = (F.floor(u * F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)
