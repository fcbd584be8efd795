"""Inspect and validate raw workbooks before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.sources.tables import LINE_COLUMNS, PRODUCT_ATTRIBUTES, read_table
from takerate.sources.workbooks import (
    explode_first_tab_cells,
    find_missing_headers,
    find_duplicate_headers,
)

# Tabs a workbook needs for both reports, mapped to their required headers.
EXPECTED_TABS = {
    "operations": LINE_COLUMNS,
    "match": ("barcode", "qr"),
    "products": ("qr", *PRODUCT_ATTRIBUTES),
    "cards": ("nmID", "createdAt", "updatedAt", "photos"),
}


def load_default_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Load each workbook's first tab, regardless of schema, as one row per text cell.

    Row and column numbers are 1-based and exclude the header row. Short rows are padded with ``''``
    and cells beyond the header width are dropped.
    """
    return explode_first_tab_cells(read_table(spark, source, "sheet_rows"))


def validate_sheet_headers(spark: SparkSession, source: str) -> DataFrame:
    """Check that every workbook has each expected tab, with the required columns and data rows.

    ``status`` is the first match among ``no_tab``, ``missing_columns``, ``repeated_columns``,
    ``no_rows`` and ``ok``. ``n_ragged`` counts rows whose width differs from the header's.
    """
    tab_name = F.col("tab_name")
    # Counting rows by width finds ragged rows without joining back to the header.
    # All other tabs are grouped under one name, as they only show that the workbook exists.
    width_counts = (
        read_table(spark, source, "sheet_rows")
        .withColumn(
            "tab_name", F.when(tab_name.isin(*EXPECTED_TABS), tab_name).otherwise("")
        )
        .groupBy("workbook", "tab_name", F.size("cells"))
        .agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("row_id"),
            F.min_by("cells", "row_id").alias("cells"),
        )
    )
    tab_stats = width_counts.groupBy("workbook", "tab_name").agg(
        F.struct(
            F.min_by("cells", "row_id").alias("header"),
            (F.sum("n") - 1).alias("n_rows"),
            (F.sum("n") - F.min_by("n", "row_id")).alias("n_ragged"),
        ).alias("tab")
    )
    expected_headers = F.map_from_arrays(
        F.lit(list(EXPECTED_TABS)),
        F.lit([list(names) for names in EXPECTED_TABS.values()]),
    )
    header = F.coalesce("tab.header", F.array())
    required = F.col("required")
    tab_checks = (
        tab_stats.groupBy("workbook")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tab_name", "tab"))).alias(
                "tabs"
            )
        )
        .select(
            "workbook",
            "tabs",
            F.explode(expected_headers).alias("tab_name", "required"),
        )
        .withColumn("tab", F.col("tabs")[tab_name])
        .withColumns(
            {
                "missing_columns": find_missing_headers(header, required),
                "repeated_columns": find_duplicate_headers(header, required),
                "n_rows": F.coalesce("tab.n_rows", F.lit(0)),
                "n_ragged": F.coalesce("tab.n_ragged", F.lit(0)),
            }
        )
    )
    status = (
        F.when(F.isnull("tab"), "no_tab")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("repeated_columns") != "", "repeated_columns")
        .when(F.col("n_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    detail_cols = ["missing_columns", "repeated_columns", "n_rows", "n_ragged"]
    return tab_checks.select(
        "workbook", "tab_name", status.alias("status"), *detail_cols
    )
