"""Steps that join lines and report keys to the mapping, catalog and listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takerate.operators.attributes import barcode_listings, barcode_products
from takerate.operators.enrichment import attach_cards, attach_mapping, attach_products
from takerate.operators.joins import lookup_with_found_flag, skew_join, strict_lookup
from takerate.operators.keyed import first_per_key
from takerate.operators.mapping import deduplicate_sheet, compute_product_totals
from takerate.plans.reports import read_period_lines
from takerate.sources.tables import PRODUCT_ATTRIBUTES, read_table, read_tables


def join_barcode_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Left join each line to all mapping rows for its barcode. Unmapped lines get nulls."""
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    joined = attach_mapping(operations.fillna(""), barcode_map)
    return joined.select("row_id", "barcode", "map_row_id", "qr")


def join_products(spark: SparkSession, source: str) -> DataFrame:
    """Left join each line to all matching catalog rows through the barcode mapping."""
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    return attach_products(operations.fillna(""), barcode_map, products).select(
        "row_id",
        "map_row_id",
        "product_row_id",
        "barcode",
        "qr",
        "product_type",
        "product",
    )


def join_cards(spark: SparkSession, source: str) -> DataFrame:
    """Left join each line to its listing's cards, keeping both join keys to show missing cards."""
    operations, cards = read_tables(spark, source, "operations", "cards")
    joined = attach_cards(operations.fillna(""), cards)
    return joined.select("row_id", "card_row_id", "nm_id", "nmid", "updated_at")


def agg_distinct_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct product keys active in the period, including any not in the catalog."""
    lines, _ = read_period_lines(spark, source)
    return compute_product_totals(
        lines, read_table(spark, source, "barcode_map")
    ).select("qr")


def join_semi_reported_keys(spark: SparkSession, source: str) -> DataFrame:
    """Filter the catalog to products active in the period, keeping duplicate rows."""
    products = read_table(spark, source, "products").fillna("")
    active_products = skew_join(
        products, agg_distinct_keys(spark, source), ["qr"], "left_semi"
    )
    return active_products.select(*products.columns)


def join_strict_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up each active product in the catalog. A missing key causes an error that names it."""
    catalog = deduplicate_sheet(
        read_table(spark, source, "products"), "qr", *PRODUCT_ATTRIBUTES
    )
    return strict_lookup(agg_distinct_keys(spark, source), catalog, "qr", "products")


def flag_unknown_products(spark: SparkSession, source: str) -> DataFrame:
    """Look up each active product in the catalog, adding a ``found`` flag instead of failing."""
    catalog = deduplicate_sheet(
        read_table(spark, source, "products"), "qr", *PRODUCT_ATTRIBUTES
    )
    return lookup_with_found_flag(agg_distinct_keys(spark, source), catalog, "qr")


def agg_first_per_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each active barcode's first reported line, which determines its report attributes."""
    lines, _ = read_period_lines(spark, source)
    line_attributes = lines.select(
        "barcode", "row_id", "nm_id", "sa_name", "subject_name"
    )
    return first_per_key(line_attributes, "barcode")


def join_barcode_product(spark: SparkSession, source: str) -> DataFrame:
    """Look up each active barcode's product, with nulls if the mapping or catalog has no match."""
    lines, _ = read_period_lines(spark, source)
    product_lookup = barcode_products(
        *read_tables(spark, source, "barcode_map", "products")
    )
    return lines.select("barcode").distinct().join(product_lookup, "barcode", "left")


def join_barcode_card(spark: SparkSession, source: str) -> DataFrame:
    """Look up each active barcode's listing, category and article.

    Card columns are null if no card matches.
    """
    lines, _ = read_period_lines(spark, source)
    return barcode_listings(lines, read_table(spark, source, "cards"))


def fill_blank(spark: SparkSession, source: str) -> DataFrame:
    """Return each active barcode's product as reported, with nulls filled with ``''``."""
    return join_barcode_product(spark, source).fillna("")
