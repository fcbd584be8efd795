"""Row and column counts at each stage of a report, to show where rows were added or dropped."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.commission import sum_or_zero
from takerate.operators.mapping import join_totals_to_products, weight_by_mapping
from takerate.operators.totals import merge_totals, period_metric_exprs

STAGE_SCHEMA = (
    "report string, stage string, n_rows bigint, n_cols int, commission_total double"
)


def compute_stage_counts(
    key: str,
    sheets: Mapping[str, DataFrame],
    daily_totals: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Return one row of counts per stage of the report keyed by ``key`` (``qr`` or ``barcode``).

    There is a stage for each sheet the report loads, followed by ``kept`` (filtered lines, counted
    once per mapping row, or once if unmapped), ``keys`` (their distinct report keys) and
    ``written`` (output rows, with their total commission).
    """
    barcode_totals = merge_totals(daily_totals, "barcode")
    weighted_totals = weight_by_mapping(barcode_totals, sheets["barcode_map"])
    keyed_totals = (
        join_totals_to_products(barcode_totals, sheets["barcode_map"])
        if key == "qr"
        else barcode_totals
    )
    sheet_names = [name for name in sheets if name != "cards" or key == "barcode"]
    stage_counts = [
        *(_summarize_stage(name, sheets[name]) for name in sheet_names),
        _summarize_stage("kept", weighted_totals, n_rows=sum_or_zero("n_lines")),
        _summarize_stage(
            "keys", merge_totals(keyed_totals, key).select(key, *period_metric_exprs())
        ),
        _summarize_stage("written", report, commission=sum_or_zero("commission_sum")),
    ]
    return reduce(DataFrame.union, stage_counts).select(F.lit(key).alias("report"), "*")


def _summarize_stage(
    stage: str,
    df: DataFrame,
    n_rows: Column | None = None,
    commission: Column | None = None,
) -> DataFrame:
    return df.agg(
        F.lit(stage).alias("stage"),
        (F.count("*") if n_rows is None else n_rows).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_cols"),
        F.lit(commission).cast("double").alias("commission_total"),
    )
