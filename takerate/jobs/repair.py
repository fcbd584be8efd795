"""Repair settlement line values corrupted by spreadsheets, where the fix is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.cells import parse_day, parse_formatted_date, parse_number
from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.joins import salted_join
from takerate.operators.lines import RAW_AMOUNT_COLUMNS, type_lines
from takerate.session import materialize, make_scratch_path
from takerate.sinks.tables import write_table
from takerate.sources.tables import read_tables

# Latin homoglyphs and the Cyrillic letters they map to.
LATIN_LOOKALIKES = "acop"
CYRILLIC_LETTERS = "асор"
# Maps each repairable typed column to the raw column it is parsed from.
RAW_COLUMN_BY_FIELD = {
    name: name for name in ("barcode", "supplier_oper_name", "rr_dt")
} | RAW_AMOUNT_COLUMNS


def repair_settlement_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day_format: str = "dd.MM.yyyy",
) -> DataFrame:
    """Repair barcodes, operation types, dates and amounts; return typed lines with repaired fields.

    Leading zeros are restored and padding is trimmed if a barcode matches exactly one barcode in
    the mapping. Operation types are matched ignoring case, padding and Latin homoglyphs. Dates may
    be in ``day_format``, and amounts may have thousands separators or a rouble or percent suffix.

    Writes three tables to the target: ``operations``, which reports can read in place of the source
    table; ``repairs``, with the old and new value of each changed cell; and ``unreadable``, with
    the dates and amounts that still cannot be parsed.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    target = target or make_scratch_path(spark, "repair")
    lines = operations.drop("repaired").fillna("")
    keyed = lines.withColumn("core", _normalize_barcode(F.col("barcode")))
    joined = salted_join(
        keyed, _get_unambiguous_barcodes(barcode_map), ["core"], "left"
    )
    repair_exprs = {
        "barcode": F.col("sole_barcode"),
        "supplier_oper_name": _repair_operation_type(F.col("supplier_oper_name")),
        "rr_dt": parse_formatted_date(F.col("rr_dt"), day_format).cast("string"),
        **{
            raw_col: _repair_number(F.col(raw_col))
            for raw_col in RAW_AMOUNT_COLUMNS.values()
        },
    }
    repairs = [
        F.when(
            repair_exprs[raw_col] != F.col(raw_col),
            _raw_value_struct(field).withField("new_value", repair_exprs[raw_col]),
        )
        for field, raw_col in RAW_COLUMN_BY_FIELD.items()
    ]
    updates = {
        raw_col: F.coalesce(value, raw_col) for raw_col, value in repair_exprs.items()
    }
    with_repairs = joined.withColumns(
        {**updates, "repairs": F.array_compact(F.array(*repairs))}
    )
    repaired = materialize(with_repairs.select(*lines.columns, "repairs"))

    write_table(repaired.select("row_id", F.inline("repairs")), target, "repairs")
    write_table(_find_unparseable_values(repaired), target, "unreadable")
    output = repaired.withColumn(
        "repaired", F.array_join("repairs.column_name", ",")
    ).drop("repairs")
    stored = write_table(output, target, "operations")
    return type_lines(stored).select("row_id", *RAW_COLUMN_BY_FIELD, "repaired")


def _raw_value_struct(field: str) -> Column:
    return F.struct(
        F.lit(field).alias("column_name"),
        F.col(RAW_COLUMN_BY_FIELD[field]).alias("raw_value"),
    )


def _normalize_barcode(barcode: Column) -> Column:
    return F.ltrim(F.trim(barcode), F.lit("0"))


def _get_unambiguous_barcodes(barcode_map: DataFrame) -> DataFrame:
    normalized = barcode_map.select(
        _normalize_barcode(F.col("barcode")).alias("core"), "barcode"
    ).distinct()
    candidates = normalized.groupBy("core").agg(
        F.min("barcode").alias("sole_barcode"), F.count("*").alias("n")
    )
    return candidates.filter((F.col("core") != "") & (F.col("n") == 1)).drop("n")


def _repair_operation_type(raw_value: Column) -> Column:
    normalized = F.translate(
        F.lower(F.trim(raw_value)), LATIN_LOOKALIKES, CYRILLIC_LETTERS
    )
    return F.coalesce(
        *(F.when(normalized == name.lower(), name) for name in OPERATION_TYPES.reported)
    )


def _repair_number(raw_value: Column) -> Column:
    stripped = F.regexp_replace(
        F.regexp_replace(raw_value, r"[ \xA0]", ""), r"[₽%]\z", ""
    )
    cleaned = F.when(
        stripped.rlike(r"\.[^,]*\z"), F.replace(stripped, F.lit(","))
    ).otherwise(stripped)
    return F.when(
        parse_number(raw_value).isNull() & parse_number(cleaned).isNotNull(), cleaned
    )


def _find_unparseable_values(lines: DataFrame) -> DataFrame:
    def flag_unparseable(field: str) -> Column:
        raw_value = F.col(RAW_COLUMN_BY_FIELD[field])
        parse = parse_day if field == "rr_dt" else parse_number
        return F.when(
            (raw_value != "") & parse(raw_value).isNull(), _raw_value_struct(field)
        )

    parse_errors = F.array(*map(flag_unparseable, ["rr_dt", *RAW_AMOUNT_COLUMNS]))
    return lines.select("row_id", F.inline(F.array_compact(parse_errors)))
