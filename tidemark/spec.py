"""Table layout specs: designated timestamp, partition unit, symbol index, sequence."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

# Partition units a table may use, finest first.
UNITS = ("hour", "day", "week", "month", "year")


def normalize_unit(unit: str | None) -> str | None:
    """Trim and lower-case a unit name; None when it is not a known unit."""
    if unit is None:
        return None
    u = unit.strip().lower()
    return u if u in UNITS else None


@dataclass(frozen=True)
class TableSpec:
    """How a time-series table is laid out.

    ``ts_column`` is the designated timestamp; rows are partitioned by its
    ``unit`` (UTC, weeks start on Monday) and ordered by it, ties by
    ``seq_column``.  ``index_column`` adds hash directories so a one-value
    lookup reads a fraction of the files; ``index_capacity`` is the expected
    number of distinct values and only sizes the directory count.
    """

    ts_column: str
    unit: str = "month"
    index_column: str | None = None
    index_capacity: int | None = None
    seq_column: str | None = None
    index_folders: int | None = None

    def __post_init__(self):
        unit = normalize_unit(self.unit)
        if not self.ts_column or not self.ts_column.strip():
            raise ValueError("a table needs a designated timestamp column")
        if unit is None:
            raise ValueError(f"unknown partition unit {self.unit!r}; use one of {UNITS}")
        if self.index_capacity is not None and self.index_capacity <= 0:
            raise ValueError("index capacity must be positive")
        if self.index_folders is not None and self.index_folders <= 0:
            raise ValueError("index folders must be positive")
        object.__setattr__(self, "unit", unit)

    @property
    def index_buckets(self) -> int:
        """Hash folders per partition: one per 16 expected values, 1 to 16.

        Hour and day partitions are many and small, so they get one folder per
        32 expected values, keeping files per partition few.  A stored table
        records the number it was written with in ``index_folders``.
        """
        if not self.index_column:
            return 0
        if self.index_folders is not None:
            return self.index_folders
        capacity = self.index_capacity or 128
        per_folder = 32 if self.unit in ("hour", "day") else 16
        return max(1, min(16, capacity // per_folder))

    @property
    def order_columns(self) -> list[str]:
        cols = [self.ts_column]
        if self.seq_column:
            cols.append(self.seq_column)
        return cols

    def resolved(self) -> "TableSpec":
        """This spec with the hash folder count fixed, as stored beside a table."""
        if not self.index_column or self.index_folders is not None:
            return self
        return TableSpec(
            self.ts_column, self.unit, self.index_column, self.index_capacity, self.seq_column, self.index_buckets
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "TableSpec":
        return cls(**json.loads(text))
