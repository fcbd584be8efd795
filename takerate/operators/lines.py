"""Filter and parse settlement lines.

Every function accepts the raw string table, the typed, date-partitioned table written by
``jobs.ingest``, or a partially typed table. Filters run before parsing to allow predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from takerate.functions.cells import (
    parse_day,
    parse_formatted_date,
    parse_number,
    strip_time,
)
from takerate.functions.commission import (
    OPERATION_TYPES,
    OperationTypes,
    commission_rate,
    contribution,
    total_rate,
)
from takerate.operators.period import REPORT_DAYS, ReportPeriod
from takerate.sources.tables import LATEST_PARTITIONS

# Maps each typed amount column to the raw string column it is parsed from.
RAW_AMOUNT_COLUMNS = {
    "retail": "retail_amount",
    "pay": "ppvz_for_pay",
    "spp": "ppvz_spp_prc",
}

TYPED_LINE_SCHEMA = (
    "row_id bigint, rrd_id string, barcode string, nm_id string, sa_name string,"
    " subject_name string, supplier_oper_name string, rr_dt date, retail double, pay double,"
    " spp double, loaded_at timestamp"
)

MICROS_PER_HOUR = 3_600_000_000


def _has_typed_dates(operations: DataFrame) -> bool:
    return isinstance(operations.schema["rr_dt"].dataType, DateType)


def _line_date(operations: DataFrame) -> Column:
    return F.col("rr_dt") if _has_typed_dates(operations) else parse_day(F.col("rr_dt"))


def with_iso_days(operations: DataFrame, day_format: str | None) -> DataFrame:
    """Convert raw date strings from ``day_format`` to ISO format. The format is never inferred."""
    if day_format is None or _has_typed_dates(operations):
        return operations
    iso_day = parse_formatted_date(F.col("rr_dt"), day_format).cast("string")
    return operations.withColumn("rr_dt", F.coalesce(iso_day, "rr_dt"))


def get_report_period(
    operations: DataFrame, days: int = REPORT_DAYS, anchor: date | None = None
) -> ReportPeriod:
    """Return the period ending on ``anchor``, by default the latest date across all line types.

    Finding that date scans one column and collects one value. Using it as a literal lets later
    scans skip older data and lets the wide reports name their columns.
    """
    if anchor is None:
        anchor = get_latest_day(operations).first().anchor_day
    return ReportPeriod(anchor, days)


def get_latest_day(operations: DataFrame) -> DataFrame:
    """Return one row with the latest line date as ``anchor_day``, or null if no line has a date.

    For a date-partitioned table, only the latest non-empty partition is read.
    """
    date_values = operations.select("rr_dt")
    for partition_day in operations.schema["rr_dt"].metadata.get(LATEST_PARTITIONS, ()):
        recent_dates = date_values.filter(F.col("rr_dt") >= partition_day)
        if not recent_dates.isEmpty():
            return recent_dates.agg(F.max("rr_dt").alias("anchor_day"))
    if not _has_typed_dates(operations):
        date_values = date_values.select(strip_time(F.col("rr_dt")).alias("rr_dt"))
    # Deduplicating dates before parsing saves over a third of this pass. The limit stops Spark
    # from optimizing away the ``distinct``, as it would directly under ``max``.
    parsed_dates = date_values.distinct().select(_line_date(operations).alias("day"))
    return (
        parsed_dates.orderBy(F.desc("day"))
        .limit(1)
        .agg(F.max("day").alias("anchor_day"))
    )


def type_lines(operations: DataFrame) -> DataFrame:
    """Parse ``rr_dt`` as a date and the three amounts as numbers; fill null strings with ``''``."""
    unparsed = {
        name: raw_col
        for name, raw_col in RAW_AMOUNT_COLUMNS.items()
        if name not in operations.columns
    }
    amounts = {
        name: parse_number(F.col(raw_col).cast("string"))
        for name, raw_col in unparsed.items()
    }
    typed = operations.withColumns({"rr_dt": _line_date(operations), **amounts})
    return typed.drop(*RAW_AMOUNT_COLUMNS.values()).fillna("")


def select_lines(
    operations: DataFrame,
    type_names: Sequence[str] | None = None,
    period: ReportPeriod | None = None,
    *,
    having: Column | None = None,
    types: OperationTypes = OPERATION_TYPES,
) -> DataFrame:
    """Return typed lines with ``rate``, ``contribution`` and operation type flags.

    ``type_names`` and ``period`` filter the lines; without a period, undated lines are kept. Pass
    predicates on the parsed date or amounts as ``having``, which is cheaper than filtering later.
    """
    type_name = F.col("supplier_oper_name")
    day = F.col("rr_dt")
    is_typed = _has_typed_dates(operations)
    if type_names is not None:
        operations = operations.filter(type_name.isin(*type_names))
    if period is not None:
        operations = operations.filter(
            period.contains(day) if is_typed else _date_string_in_period(period)
        )
        having = _and_date_not_null(having)
    lines = type_lines(operations)
    if having is not None:
        lines = (
            lines.filter(having)
            if is_typed
            else _filter_without_pushdown(lines, having)
        )

    retail, pay = F.col("retail"), F.col("pay")
    return lines.withColumns(
        {
            "is_sale": type_name == types.sale,
            "is_return": type_name == types.sale_return,
            "is_logistics": type_name == types.logistics,
            "is_reported": type_name.isin(*types.reported),
            "rate": commission_rate(retail, pay),
            "contribution": contribution(type_name, retail, pay, types),
        }
    )


def kept_lines(
    operations: DataFrame,
    period: ReportPeriod | None = None,
    types: OperationTypes = OPERATION_TYPES,
) -> DataFrame:
    """Return the lines included in reports: the period's sales, returns and logistics charges."""
    period = period or get_report_period(operations)
    return select_lines(operations, types.reported, period, types=types)


def dated_lines(
    operations: DataFrame,
    type_names: Sequence[str] | None = OPERATION_TYPES.reported,
    *,
    having: Column | None = None,
) -> DataFrame:
    """Return lines with a valid date from the full history. ``type_names=None`` keeps all types."""
    return select_lines(operations, type_names, having=_and_date_not_null(having))


def select_priced_sales(operations: DataFrame) -> DataFrame:
    """Return all dated sales with valid amounts, adding ``total`` (rate plus discount)."""
    sales = dated_lines(operations, OPERATION_TYPES.sales, having=has_valid_total())
    return sales.withColumn("total", total_rate(F.col("rate"), F.col("spp")))


def _and_date_not_null(condition: Column | None) -> Column:
    return (
        F.isnotnull("rr_dt") if condition is None else F.isnotnull("rr_dt") & condition
    )


def _date_string_in_period(period: ReportPeriod) -> Column:
    # ISO dates sort lexicographically, so Parquet statistics can skip row groups before parsing.
    # The date part is followed by nothing, a space or "T", all of which sort below "U".
    if period.last is None:
        return F.lit(False)
    return F.col("rr_dt").between(str(period.first), f"{period.last}U")


def _filter_without_pushdown(lines: DataFrame, condition: Column) -> DataFrame:
    # Spark would push a plain filter below the parsing and parse its columns twice, making the scan
    # about 50% slower. Exploding to zero or one row is equivalent and is not pushed down.
    return lines.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def has_valid_rate() -> Column:
    """Check that a line's rate is computed from its amounts, not a placeholder 0 or null."""
    return (F.col("retail") > 0) & F.col("pay").isNotNull()


def has_valid_total() -> Column:
    """Check that a line has both a valid rate and a non-null discount."""
    return has_valid_rate() & F.col("spp").isNotNull()


def is_loaded_earlier(operations: DataFrame, hours: int) -> Column:
    """Check that a line was loaded at least ``hours`` before the latest load of ``operations``."""
    latest_micros = get_latest_load_micros(operations)
    cutoff_micros = (
        None if latest_micros is None else latest_micros - hours * MICROS_PER_HOUR
    )
    return F.col("loaded_at") <= F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))


def get_latest_load_micros(operations: DataFrame) -> int | None:
    """Return the latest ``loaded_at`` in epoch microseconds, avoiding time zone conversion."""
    return operations.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
