"""Load CSV exports of spreadsheet tabs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate import files
from takerate.functions.digests import row_hash
from takerate.operators.ordered import with_exclusive_cumsum
from takerate.session import materialize

# Standard spreadsheet CSV dialect: UTF-8, with embedded quotes escaped by doubling.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
COMPLETE_ROW_PATTERN = rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z"
POSITIONAL_ID_METADATA = {"numbered_by": "position"}


def read_sheet(
    spark: SparkSession, path: str, *, line_breaks: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header, with ``''`` for blanks.

    ``line_breaks`` enables multiline parsing, which makes files non-splittable. If it is ``None``,
    large files are scanned in parallel to detect multiline cells. For duplicate headers, the
    leftmost column keeps the name. Multiple files must share the same unique headers, or the read
    fails rather than misalign columns. An empty source returns a DataFrame with no columns.
    """
    if line_breaks is None:
        line_breaks = not (
            _is_worth_splitting(spark, path) and _has_single_line_rows(spark, path)
        )
    reader = spark.read.options(header=True, multiLine=line_breaks, **CSV_OPTIONS)
    try:
        df = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).select()
    names = df.columns
    if len(df.inputFiles()) > 1:
        df = reader.csv(path, df.schema, enforceSchema=False)
    elif any(name.endswith(str(position)) for position, name in enumerate(names)):
        # Spark appends the column index to every occurrence of a duplicate header.
        headers = [
            cell or "" for cell in reader.csv(path, df.schema, header=False).first()
        ]
        lowercase_headers = [header.lower() for header in headers]
        names = [
            (
                header
                if header and lowercase_headers.index(header.lower()) == position
                else names[position]
            )
            for position, header in enumerate(headers)
        ]
    # Headers are free text; temporary names stop Spark from parsing their dots and backticks.
    temp_names = [f"c{position}" for position in range(len(names))]
    return df.toDF(*temp_names).fillna("").toDF(*names)


def has_positional_row_ids(df: DataFrame) -> bool:
    """Return whether ``row_id`` is only a position in one export, and not stable across exports."""
    return POSITIONAL_ID_METADATA.items() <= df.schema["row_id"].metadata.items()


def with_row_id(sheet: DataFrame) -> DataFrame:
    """Add a numeric ``row_id`` to a freshly read sheet, from its own column or else file order.

    A row whose own ID is empty or unparseable gets a hash-based ID that sorts last.
    """
    if "row_id" in sheet.columns:
        fallback_id = F.shiftrightunsigned(row_hash(sheet.columns), 3) + 2**62
        return sheet.withColumn(
            "row_id", F.coalesce(F.col("row_id").try_cast("long"), fallback_id)
        )
    position_cols = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    # IDs are consecutive within a file block, so a per-block offset avoids sorting the rows.
    df = materialize(sheet.withColumns(position_cols))
    block_keys = ["_file", "_block"]
    block_sizes = df.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.min("_line").alias("first")
    )
    offset = (F.col("rows_before") + 1 - F.col("first")).alias("_shift")
    block_offsets = materialize(
        with_exclusive_cumsum(block_sizes, block_keys, "size", "rows_before").select(
            *block_keys, offset
        )
    )
    numbered = df.join(block_offsets, block_keys).withColumn(
        "row_id", F.col("_line") + F.col("_shift")
    )
    return numbered.drop(*position_cols, "_shift").withMetadata(
        "row_id", POSITIONAL_ID_METADATA
    )


def _is_worth_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether the average file is larger than Spark's input split size."""
    n_files, n_bytes = files.sizes(spark, path)
    sql_conf = spark._jconf
    n_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = max(sql_conf.filesOpenCostInBytes(), n_bytes / n_cores)
    return n_bytes > n_files * min(sql_conf.filesMaxPartitionBytes(), bytes_per_core)


def _has_single_line_rows(spark: SparkSession, path: str) -> bool:
    line = F.col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(COMPLETE_ROW_PATTERN))
        .isEmpty()
    )
