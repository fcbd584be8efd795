"""Resolve product identity across barcode remappings and listing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.components import connected_components
from takerate.operators.joins import skew_join
from takerate.session import checkpoint
from takerate.sources.tables import read_tables


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group barcodes into connected components (families) by shared product keys or listings.

    A family is identified by its minimum barcode. Barcodes that share a key are each linked to the
    minimum barcode for that key (its hub) rather than pairwise, so a key with n barcodes produces
    n edges.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    barcode_keys = checkpoint(
        _select_barcode_keys(barcode_map, "qr")
        .union(_select_barcode_keys(operations, "nm_id"))
        .distinct()
    )
    hubs = barcode_keys.groupBy("kind", "key").agg(F.min("barcode").alias("hub"))
    has_key = F.col("key") != ""
    # Every product key has exactly one hub, so counting hub rows counts each product once.
    is_product_hub = (
        has_key & (F.col("kind") == "qr") & (F.col("hub") == F.col("barcode"))
    )
    edges = checkpoint(
        skew_join(barcode_keys, hubs, ["kind", "key"]).select(
            "barcode",
            F.when(has_key, F.col("hub")).alias("hub"),
            is_product_hub.alias("leads"),
        )
    )
    components = connected_components(edges.select("barcode", "hub").toDF("a", "b"))
    members = checkpoint(
        edges.groupBy("barcode")
        .agg(F.count_if("leads").alias("n_led"))
        .join(components.withColumnRenamed("node", "barcode"), "barcode", "left")
        .withColumn("component", F.coalesce("component", "barcode"))
    )
    families = members.groupBy("component").agg(
        F.min("barcode").alias("family"),
        F.count("*").alias("n_barcodes"),
        F.sum("n_led").alias("n_products"),
    )
    return skew_join(members, families, ["component"]).select(
        "barcode", "family", "n_barcodes", "n_products"
    )


def _select_barcode_keys(df: DataFrame, key: str) -> DataFrame:
    valid_df = df.filter(F.col("barcode") != "").fillna("")
    return valid_df.select("barcode", F.lit(key).alias("kind"), F.col(key).alias("key"))
