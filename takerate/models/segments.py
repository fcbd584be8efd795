"""Cluster barcodes into segments by commission rate, discount and return share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.lines import has_valid_total, get_report_period, select_lines
from takerate.session import checkpoint
from takerate.sources.tables import read_table

# A standard deviation this small is rounding noise, which standardisation would amplify.
MIN_SPREAD = 1e-9


def cluster_commission_profiles(
    spark: SparkSession,
    source: str,
    *,
    segments: int = 5,
    min_lines: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the report-period profile and ``segment`` of each barcode with enough valid trades."""
    operations = read_table(spark, source, "operations")
    profiles = (
        select_lines(
            operations,
            OPERATION_TYPES.trades,
            get_report_period(operations),
            having=has_valid_total(),
        )
        .filter(F.col("barcode") != "")
        .groupBy("barcode")
        .agg(
            F.avg("rate").alias("rk_avg"),
            F.avg("spp").alias("spp_avg"),
            F.avg(F.col("is_return").cast("int")).alias("return_share"),
            F.count("*").alias("n_lines"),
        )
        .filter(F.col("n_lines") >= min_lines)
        .drop("n_lines")
    )
    return with_segments(
        profiles, ["rk_avg", "spp_avg", "return_share"], segments, seed
    )


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], n_segments: int, seed: int
) -> DataFrame:
    """Add a zero-based ``segment`` by running k-means on the standardised features."""
    df = checkpoint(df)
    means, stddevs = df.agg(
        F.array(*map(F.avg, feature_cols)), F.array(*map(F.stddev_pop, feature_cols))
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_cols, means, stddevs, strict=True)
        if (stddev or 0.0) > MIN_SPREAD
    ]
    if not scaled_features:
        return df.withColumn("segment", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
