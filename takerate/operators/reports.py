"""Build the wide product and barcode reports.

Both start from the period's totals per barcode and day, which can be computed from the settlement
lines or read from the table that ``jobs.daily_totals`` maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from takerate.operators.attributes import describe_barcodes, spelt_totals
from takerate.operators.joins import strict_lookup
from takerate.operators.layout import (
    REPORT_LABELS,
    get_layout_columns,
    with_sheet_constants,
)
from takerate.operators.lines import kept_lines
from takerate.operators.mapping import (
    deduplicate_sheet,
    sum_by_product,
    weight_by_mapping,
)
from takerate.operators.period import ReportPeriod
from takerate.operators.series import aggregate_daily_series, pivot_daily_metrics
from takerate.operators.totals import merge_totals, period_metric_exprs
from takerate.session import materialize
from takerate.sources.tables import PRODUCT_ATTRIBUTES


def build_product_report(
    daily_totals: DataFrame,
    barcode_map: DataFrame,
    products: DataFrame,
    period: ReportPeriod,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return attributes, period metrics and daily metrics per product, sorted by ``qr``.

    A ``qr`` missing from the catalog is dropped, or fails the query if ``strict`` is set.
    Attribute columns missing from the catalog are omitted.
    """
    product_totals = sum_by_product(daily_totals, barcode_map, "rr_dt")
    metrics = aggregate_daily_series(product_totals, "qr").select(
        "qr", *period_metric_exprs(), "by_day"
    )
    catalog = deduplicate_sheet(
        products, "qr", *(a for a in PRODUCT_ATTRIBUTES if a in products.columns)
    )
    if strict:
        enriched_df = strict_lookup(metrics, catalog, "qr", "products")
    else:
        enriched_df = metrics.join(catalog, "qr")
    return _finalize_report(enriched_df, "qr", period)


def build_barcode_report(
    daily_totals: DataFrame,
    barcode_map: DataFrame,
    attributes: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Return attributes, period metrics and daily metrics per barcode, sorted by ``barcode``.

    Unmapped barcodes are included. ``attributes`` is the output of ``describe_barcodes`` for the
    lines of the same period.
    """
    weighted_totals = weight_by_mapping(
        aggregate_daily_series(daily_totals, "barcode"), barcode_map
    )
    metrics = weighted_totals.select("barcode", *period_metric_exprs(), "by_day")
    enriched_df = metrics.join(attributes, "barcode", "left")
    return _finalize_report(enriched_df, "barcode", period)


class ReportBuilder:
    """Build both reports for one period from a single scan of its lines."""

    def __init__(
        self,
        operations: DataFrame,
        barcode_map: DataFrame,
        products: DataFrame,
        cards: DataFrame,
        period: ReportPeriod,
        *,
        strict: bool = False,
    ) -> None:
        totals = materialize(spelt_totals(kept_lines(operations, period)))
        attributes = describe_barcodes(totals, barcode_map, products, cards)
        self.daily_totals = merge_totals(totals, "barcode", "rr_dt")
        self.by_key = {
            "qr": build_product_report(
                self.daily_totals, barcode_map, products, period, strict=strict
            ),
            "barcode": build_barcode_report(
                self.daily_totals, barcode_map, attributes, period
            ),
        }


def _finalize_report(
    enriched_df: DataFrame, key: str, period: ReportPeriod
) -> DataFrame:
    df = with_sheet_constants(enriched_df)
    sorted_df = df.select(
        *get_layout_columns(df, REPORT_LABELS[key]), "by_day"
    ).orderBy(key)
    return pivot_daily_metrics(sorted_df, period)
