"""Simulate input that arrives incrementally, one file at a time."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

from aerolag.sources.inputs import input_path
from tests.support.data import write_rows


class IncrementalDataDir:
    """A data directory where one table arrives as three files, each repeating the last rows of the previous file."""

    def __init__(
        self, base_dir: Path, tables: dict[str, list[dict]], table_name: str
    ) -> None:
        self.data_dir = str(base_dir / "data")
        self.name = table_name
        self.arrived = 0
        for static_table in tables.keys() - {table_name}:
            write_rows(
                Path(input_path(self.data_dir, static_table)),
                static_table,
                tables[static_table],
            )
        rows = tables[table_name]
        boundaries = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
        self.files = [
            rows[max(start - 8, 0) : end] for start, end in pairwise(boundaries)
        ]

    def land(self, num_files: int) -> None:
        for file_index in range(self.arrived, self.arrived + num_files):
            path = Path(
                input_path(self.data_dir, self.name), f"part-{file_index}.parquet"
            )
            write_rows(path, self.name, self.files[file_index])
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        self.arrived += num_files
