"""Single-pass approximate aggregations over the full history, shuffling sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.lines import dated_lines, has_valid_rate, select_lines
from takerate.operators.period import REPORT_DAYS
from takerate.operators.series import explode_trailing_windows
from takerate.sources.tables import read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 500
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# This many counters keep the count error below 0.1% of all lines.
MAX_TRACKED_ITEMS = 3_000
# There are only three operation types, so partial sketches are first merged into this many
# buckets per type.
SKETCH_MERGE_PARTITIONS = 256


def approx_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate commission rate quantiles per category.

    Covers all sales and returns with a valid date and rate. ``n_lines`` is exact.
    """
    operations = read_table(spark, source, "operations")
    quantiles = F.percentile_approx("rate", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        dated_lines(operations, OPERATION_TYPES.trades, having=has_valid_rate())
        .groupBy("subject_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_active_barcodes(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct active barcodes per day and per trailing 30-day window.

    The 30-day count estimates the row count of that day's barcode report. One HyperLogLog sketch is
    built per day, and each window is a union of daily sketches. ``n_lines`` is exact.
    """
    lines = dated_lines(read_table(spark, source, "operations"))
    # Hash the barcodes: the sketch ignores empty strings, but the blank barcode has a report row.
    daily_sketches = lines.groupBy("rr_dt").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg(F.xxhash64("barcode"), DISTINCT_PRECISION).alias("sketch"),
    )
    is_last_day = F.col("rr_dt") == F.col("window_end")
    return (
        explode_trailing_windows(daily_sketches, REPORT_DAYS)
        .groupBy("window_end")
        .agg(
            F.max(F.when(is_last_day, F.col("n_lines"))).alias("n_lines"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias(
                "barcodes_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("barcodes_30d"),
        )
        .filter(F.isnotnull("n_lines"))
        .withColumnRenamed("window_end", "rr_dt")
    )


def approx_busiest_barcodes(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: barcodes on about 0.4% or more of sales, returns or logistics charges.

    Given the sketch's error bound, every barcode on at least 0.5% of an operation type's lines is
    returned, and none below 0.25%.
    """
    min_share = 0.00375
    lines = select_lines(
        read_table(spark, source, "operations"), OPERATION_TYPES.reported
    )
    sketch = F.expr(f"approx_top_k_accumulate(barcode, {MAX_TRACKED_ITEMS})").alias(
        "sketch"
    )
    bucketed_lines = lines.withColumn(
        "part", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS
    )
    # At most 400 barcodes can each account for 0.25% of the lines, so the top 400 include them all.
    top_k = F.expr("approx_top_k_estimate(approx_top_k_combine(sketch), 400)").alias(
        "busiest"
    )
    return (
        bucketed_lines.groupBy("supplier_oper_name", "part")
        .agg(sketch, F.count("*").alias("n_lines"))
        .groupBy("supplier_oper_name")
        .agg(top_k, F.sum("n_lines").alias("type_lines"))
        .select("supplier_oper_name", F.inline("busiest"), "type_lines")
        .withColumnsRenamed({"item": "barcode", "count": "est_lines"})
        .filter(F.col("est_lines") >= min_share * F.col("type_lines"))
    )
