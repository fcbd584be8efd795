"""Helpers for writing spreadsheet exports and inspecting job output files."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from takerate.sources.tables import LINE_COLUMNS


def write_export(directory: Path, lines: Sequence[dict], *extra_columns: str) -> str:
    """Write lines as ``operations.csv``, by default without any id, and return the folder."""
    directory.mkdir(parents=True, exist_ok=True)
    with open(
        directory / "operations.csv", "w", encoding="utf-8", newline=""
    ) as csv_file:
        writer = csv.DictWriter(
            csv_file, [*LINE_COLUMNS, *extra_columns], extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(lines)
    return str(directory)


def list_data_files(directory: str) -> set[Path]:
    """Return all part files under a directory, asserting that there is at least one.

    Spark generates new file names on every write, so unchanged names mean nothing was rewritten.
    """
    part_files = set(Path(directory).rglob("part-*"))
    assert part_files
    return part_files


def count_rows(parquet_files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in parquet_files)


def read_csv_rows(directory: str) -> list[list[str]]:
    contents = [
        path.read_bytes().decode() for path in sorted(list_data_files(directory))
    ]
    return [
        row for text in contents for row in csv.reader(text.splitlines(keepends=True))
    ]
