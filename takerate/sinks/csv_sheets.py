"""Write DataFrames as spreadsheet-compatible CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from takerate import files
from takerate.session import checkpoint
from takerate.sources.csv_sheets import CSV_OPTIONS


def write_sheet(
    rows: DataFrame,
    folder: str,
    name: str,
    *,
    header: bool = True,
    skip_empty: bool = False,
    compression: str | None = None,
) -> str:
    """Overwrite the sheet ``NAME.csv`` in ``folder`` in place and return its path.

    The sheet is a directory of part files, written in parallel, whose names sort in row order. If
    ``skip_empty`` is set and there are no rows and no header to write, the existing sheet is kept.
    ``read_sheet`` transparently reads files written with a ``compression`` codec such as ``gzip``.
    """
    path = files.claim_output_path(rows.sparkSession, folder, f"{name}.csv")
    if skip_empty and not header:
        rows = checkpoint(rows)
        if rows.isEmpty():
            return path
    writer = rows.write.mode("overwrite").options(
        header=header, lineSep="\n", **CSV_OPTIONS
    )
    writer.csv(path, compression=compression)
    return path
