"""Apply the manually maintained mapping from barcodes to product keys.

A line counts once per mapping row for its barcode, so a barcode listed twice counts twice.
Totals are multiplied by the number of duplicate rows instead of being joined to each one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.operators.joins import skew_join
from takerate.operators.keyed import first_per_key
from takerate.operators.totals import TOTALS_COLUMNS, aggregate_line_totals


def deduplicate_sheet(
    sheet: DataFrame, key: str, *columns: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the given columns of the first row per key, filling null strings with ``''``."""
    selected = sheet.select(*scope, key, "row_id", *columns).fillna("")
    return first_per_key(selected, *scope, key).drop("row_id")


def get_product_links(barcode_map: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each distinct (barcode, qr) pair with its mapping row count in ``n_copies``."""
    grouped = barcode_map.fillna("").groupBy(*scope, "barcode", "qr")
    return grouped.agg(F.count("*").alias("n_copies"))


def join_totals_to_products(
    totals: DataFrame,
    barcode_map: DataFrame,
    *,
    scope: Sequence[str] = (),
    amounts: Sequence[str] = TOTALS_COLUMNS,
) -> DataFrame:
    """Join barcode totals to each mapped ``qr``, dropping unmapped barcodes.

    ``scope`` lists additional join keys, such as the account that owns both rows.
    """
    joined = skew_join(
        totals, get_product_links(barcode_map, scope), [*scope, "barcode"]
    )
    return _multiply_by_copies(joined, amounts)


def weight_by_mapping(
    totals: DataFrame, barcode_map: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Multiply barcode totals by their mapping row count. Unmapped barcodes count once."""
    join_keys = [*scope, "barcode"]
    mapping_counts = (
        barcode_map.fillna("").groupBy(*join_keys).agg(F.count("*").alias("n_copies"))
    )
    return _multiply_by_copies(
        totals.join(mapping_counts, join_keys, "left").fillna(1, "n_copies"),
        TOTALS_COLUMNS,
    )


def sum_by_product(
    barcode_totals: DataFrame, barcode_map: DataFrame, *keys: str
) -> DataFrame:
    """Roll up sums and counts from ``barcode`` to ``qr``, also grouping by ``keys``."""
    amounts = [
        name for name in barcode_totals.columns if name not in ("barcode", *keys)
    ]
    joined = join_totals_to_products(barcode_totals, barcode_map, amounts=amounts)
    return joined.groupBy("qr", *keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )


def compute_product_totals(
    lines: DataFrame, barcode_map: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate line totals by ``qr`` and any additional grouping ``keys``."""
    return sum_by_product(
        aggregate_line_totals(lines, "barcode", *keys), barcode_map, *keys
    )


def compute_catalog_coverage(barcode_map: DataFrame, products: DataFrame) -> DataFrame:
    """Count each barcode's mapping rows with and without a matching ``qr`` in the catalog."""
    catalog = (
        products.select("qr").fillna("").distinct().withColumn("is_known", F.lit(True))
    )
    joined = skew_join(
        barcode_map.select("barcode", "qr").fillna(""), catalog, ["qr"], "left"
    )
    return joined.groupBy("barcode").agg(
        F.count("is_known").alias("n_known"),
        F.count_if(F.col("is_known").isNull()).alias("n_unknown"),
    )


def _multiply_by_copies(totals: DataFrame, amounts: Sequence[str]) -> DataFrame:
    n_copies = F.col("n_copies")
    return totals.withColumns({name: F.col(name) * n_copies for name in amounts}).drop(
        "n_copies"
    )
