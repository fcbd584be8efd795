"""Enrich settlement lines by left-joining the reference sheets.

Unlike the reports, these joins do not deduplicate the sheets first: duplicate keys fan out rows,
and each sheet's ``row_id`` identifies the matched row. Unmatched lines get nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.operators.joins import is_broadcastable, salted_join, skew_join
from takerate.session import materialize


def attach_mapping(lines: DataFrame, barcode_map: DataFrame) -> DataFrame:
    """Join the barcode map to add ``map_row_id`` and ``qr``."""
    mapping = _rows(barcode_map, "map_row_id", "barcode", "qr")
    return salted_join(lines, mapping, ["barcode"], "left")


def attach_products(
    lines: DataFrame, barcode_map: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the barcode map and catalog to add the cost price, product type and product name."""
    mapping = _rows(barcode_map, "map_row_id", "barcode", "qr", "cost_price")
    catalog = _rows(products, "product_row_id", "qr", "product_type", "product")
    # Join the two small sheets first to avoid shuffling the lines on a key that is often null.
    product_lookup = materialize(skew_join(mapping, catalog, ["qr"], "left"))
    return salted_join(lines, product_lookup, ["barcode"], "left")


def attach_cards(
    lines: DataFrame, cards: DataFrame, *, counted_on: DataFrame | None = None
) -> DataFrame:
    """Join cards on ``nmid`` = ``nm_id`` to add the card's identifiers and ``updated_at``."""
    return salted_join(
        lines, _prepare_card_lookup(cards), ["nm_id"], "left", counted_on=counted_on
    )


def attach_sheets(
    lines: DataFrame, barcode_map: DataFrame, products: DataFrame, cards: DataFrame
) -> DataFrame:
    """Join products and cards, shuffling the lines at most once. Join keys must be non-null."""
    if is_broadcastable(_prepare_card_lookup(cards)):
        return attach_cards(attach_products(lines, barcode_map, products), cards)
    join_keys = ["barcode", "nm_id"]
    distinct_keys = materialize(
        lines.groupBy(*join_keys).agg(F.min("row_id").alias("row_id"))
    )
    enriched_keys = attach_cards(
        attach_products(distinct_keys, barcode_map, products),
        cards,
        counted_on=distinct_keys,
    )
    return salted_join(
        lines, materialize(enriched_keys.drop("row_id")), join_keys, "left"
    )


def _prepare_card_lookup(cards: DataFrame) -> DataFrame:
    return _rows(cards, "card_row_id", "nmid", "updated_at").withColumn(
        "nm_id", F.col("nmid")
    )


def _rows(sheet: DataFrame, row_id_alias: str, *columns: str) -> DataFrame:
    return sheet.select(F.col("row_id").alias(row_id_alias), *columns).fillna("")
