"""Write plain Parquet tables in the layout that ``sources.tables`` reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from takerate import files


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``NAME.parquet`` in ``folder`` and read it back."""
    path = files.claim_output_path(rows.sparkSession, folder, f"{name}.parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
