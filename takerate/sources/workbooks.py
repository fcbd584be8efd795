"""Parse the raw rows of multiple workbooks into tables.

A tab is the set of rows that share ``workbook`` and ``tab_name``; the row with the lowest
``row_id`` is its header. Column order can vary between tabs, so cells are resolved by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.operators.joins import salted_join
from takerate.operators.ordered import with_row_number
from takerate.session import materialize


def find_missing_headers(header: Column, required: Column) -> Column:
    """Return the required names missing from the header, comma-separated in ``required`` order."""
    return F.array_join(F.array_except(required, header), ",")


def find_duplicate_headers(header: Column, required: Column) -> Column:
    """Return the required names that appear more than once in the header, comma-separated."""

    def is_duplicate(name: Column) -> Column:
        return F.size(F.array_remove(header, name)) < F.size(header) - 1

    return F.array_join(F.filter(required, is_duplicate), ",")


def _cell_at(index: Column) -> Column:
    """Return the cell at a 0-based index, or ``''`` if it is null or out of range."""
    return F.coalesce(F.get("cells", index), F.lit(""))


def _get_first_rows(df: DataFrame) -> DataFrame:
    """Return the first row of each workbook. Joins on ``row_id`` to avoid sorting the cell data."""
    min_row_ids = df.groupBy("workbook").agg(F.min("row_id").alias("row_id"))
    return df.join(min_row_ids.select("row_id"), "row_id", "left_semi")


class WorkbookTabs:
    """Reader for the tabs with a given name across all workbooks.

    A tab is rejected entirely if its header is missing a ``required`` column. A missing
    ``optional`` column is null for that tab's rows. Names must match exactly; if a name is
    duplicated, the leftmost column is used.
    """

    def __init__(
        self,
        sheet_rows: DataFrame,
        tab_name: str,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> None:
        self._columns = [*required, *optional]
        self._rows = sheet_rows.filter(F.col("tab_name") == tab_name).drop("tab_name")
        positions = [
            F.array_position("cells", name).cast("int") for name in self._columns
        ]
        required_names = F.lit(list(required)).cast("array<string>")
        self._headers = materialize(
            _get_first_rows(self._rows).select(
                "workbook",
                F.lit(tab_name).alias("tab_name"),
                F.col("row_id").alias("header_row_id"),
                F.array(*positions).alias("positions"),
                find_missing_headers(F.col("cells"), required_names).alias(
                    "missing_columns"
                ),
            )
        )

    def found(self) -> DataFrame:
        """Return every tab with its ``missing_columns``, which is ``''`` for valid tabs."""
        return self._headers.select("workbook", "tab_name", "missing_columns")

    def refused(self) -> DataFrame:
        """Return the tabs rejected for missing a required column."""
        return self.found().filter(F.col("missing_columns") != "")

    def lacking(self, names: Sequence[str]) -> DataFrame:
        """Return each tab's workbook with an array of the ``names`` missing from its header."""
        missing = (
            F.when(F.col("positions")[self._columns.index(n)] == 0, n) for n in names
        )
        return self._headers.select(
            "workbook", F.array_compact(F.array(*missing)).alias("lacking")
        )

    def table(self) -> DataFrame:
        """Return the data rows of all valid tabs as raw strings in named columns."""
        valid_headers = self._headers.filter(F.col("missing_columns") == "")
        rows = salted_join(self._rows, valid_headers, ["workbook"])
        positions = {
            name: F.col("positions")[i] for i, name in enumerate(self._columns)
        }
        cells = [
            F.when(pos > 0, _cell_at(pos - 1)).alias(name)
            for name, pos in positions.items()
        ]
        data_rows = rows.filter(F.col("row_id") > F.col("header_row_id"))
        return data_rows.select("row_id", "workbook", *cells)


def explode_first_tab_cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode each workbook's first tab into one row per data cell, with row and column numbers."""
    rename_map = {"row_id": "header_row_id", "cells": "header_cells"}
    headers = materialize(_get_first_rows(sheet_rows).withColumnsRenamed(rename_map))
    rows = salted_join(
        sheet_rows, headers.drop("header_cells"), ["workbook", "tab_name"]
    )
    data_rows = rows.filter(F.col("row_id") > F.col("header_row_id"))
    numbered = with_row_number(data_rows, ["workbook"], ["row_id"], "row_no")
    with_headers = salted_join(
        numbered, headers.select("workbook", "header_cells"), ["workbook"]
    )
    return with_headers.select(
        "*", F.posexplode("header_cells").alias("index", "header")
    ).select(
        "workbook",
        "tab_name",
        "row_no",
        (F.col("index") + 1).alias("col_no"),
        F.coalesce("header", F.lit("")).alias("header"),
        _cell_at(F.col("index")).alias("cell"),
    )
