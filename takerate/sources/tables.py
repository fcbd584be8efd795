"""Schemas for the settlement tables, and readers that resolve them by name."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerate import files
from takerate.sources.csv_sheets import read_sheet, with_row_id

SCHEMAS = {
    "operations": (
        "row_id bigint, rrd_id string, barcode string, nm_id string, sa_name string,"
        " subject_name string, supplier_oper_name string, rr_dt string, retail_amount string,"
        " ppvz_for_pay string, ppvz_spp_prc string, loaded_at timestamp"
    ),
    "barcode_map": "row_id bigint, barcode string, qr string, cost_price string",
    "products": (
        "row_id bigint, qr string, create_date string, se string, product_type string,"
        " product string, link_photo string"
    ),
    "cards": (
        "row_id bigint, nmid string, created_at string, updated_at string, description string,"
        " photos string"
    ),
    "card_feed": (
        "row_id bigint, nmid string, updated_at timestamp, description string,"
        " photos array<struct<big: string, url: string>>"
    ),
    "sheet_rows": "row_id bigint, workbook string, tab_name string, cells array<string>",
}

# Settlement line columns used by both reports.
LINE_COLUMNS = (
    "barcode",
    "nm_id",
    "sa_name",
    "subject_name",
    "supplier_oper_name",
    "rr_dt",
    "retail_amount",
    "ppvz_for_pay",
    "ppvz_spp_prc",
)

PRODUCT_ATTRIBUTES = ("create_date", "se", "product_type", "product", "link_photo")

# Required columns for each of the reports' four input sheets.
REPORT_REQUIRED_COLUMNS = {
    "operations": LINE_COLUMNS,
    "barcode_map": ("barcode", "qr"),
    "products": ("qr", *PRODUCT_ATTRIBUTES),
    "cards": ("nmid", "created_at", "updated_at", "photos"),
}

# Maps sheet headers to table column names where they differ.
HEADER_RENAMES = {
    "costPrice": "cost_price",
    "nmID": "nmid",
    "createdAt": "created_at",
    "updatedAt": "updated_at",
}

CATALOG_PREFIX = "catalog:"
# Metadata key on a date partition column that lists the last few partition values, latest first.
LATEST_PARTITIONS = "latest_partitions"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def with_table_overrides(source: str, **locations: str) -> str:
    """Return a source string that overrides the location of individual tables.

    A location is a path ending in ``.parquet`` or ``.csv``, or ``catalog:DATABASE.TABLE``. The
    result is a plain string, such as ``/data/shop;products=/data/catalog/goods.csv``, so it can be
    passed to any job, including on the command line.
    """
    return ";".join(
        [source, *(f"{name}={location}" for name, location in locations.items())]
    )


def read_table(
    spark: SparkSession,
    source: str,
    name: str = "operations",
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read one table from a source, by default the settlement lines.

    ``source`` is either a directory containing ``NAME.parquet`` or the sheet export ``NAME.csv``
    (each a file or a directory), or ``catalog:DATABASE`` for tables in the Spark catalog. Use
    ``with_table_overrides`` to read individual tables from elsewhere. ``line_breaks`` is passed to
    ``read_sheet``.
    """
    df, is_export = _open(spark, source, name, line_breaks)
    if is_export:
        df = with_row_id(df)
        if "loaded_at" in df.columns:
            df = df.withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp"))
    return df


def validate_table(
    spark: SparkSession, source: str, name: str, required: Iterable[str]
) -> None:
    """Raise unless the table exists and has the required columns. No data rows are read."""
    df, is_export = _open(spark, source, name)
    require_columns(df, name, required if is_export else ("row_id", *required))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables from a source, in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str = "operations"
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(input_dir)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def require_columns(df: DataFrame, name: str, required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")


def _open(
    spark: SparkSession, source: str, name: str, line_breaks: bool | None = True
) -> tuple[DataFrame, bool]:
    """Return the raw table and whether it is a CSV sheet export."""
    location = _resolve_location(spark, source, name)
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX)), False
    if location.endswith(".csv"):
        sheet = read_sheet(spark, location, line_breaks=line_breaks)
        return sheet.withColumnsRenamed(HEADER_RENAMES), True
    df = spark.read.parquet(location)
    if ("rr_dt", "date") in df.dtypes:
        partition_dates = sorted(
            day
            for day in files.list_markers(spark, location, "rr_dt=")
            if day[0].isdigit()
        )
        df = df.withMetadata("rr_dt", {LATEST_PARTITIONS: partition_dates[::-1][:3]})
    return df, False


def _resolve_location(spark: SparkSession, source: str, name: str) -> str:
    base_source, *overrides = re.split(r";(\w+)=", source)
    if location := dict(zip(overrides[::2], overrides[1::2], strict=True)).get(name):
        return location
    if base_source.startswith(CATALOG_PREFIX):
        return f"{base_source}.{name}"
    for path in (f"{base_source}/{name}.parquet", f"{base_source}/{name}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{base_source} holds neither {name}.parquet nor {name}.csv"
    )
