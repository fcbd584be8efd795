"""Line-level queries that identify possible claims against the marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.joins import skew_join
from takerate.operators.keyed import top_n_per_key
from takerate.operators.lines import (
    dated_lines,
    select_priced_sales,
    get_report_period,
    select_lines,
)
from takerate.operators.medians import compute_exact_medians
from takerate.session import materialize
from takerate.sources.tables import read_table


def overcharged_sales(
    spark: SparkSession, source: str, *, excess: float = 5.0, min_peers: int = 5
) -> DataFrame:
    """Return sales whose total rate is over ``excess`` points above their category's daily median.

    The total rate is compared because a buyer discount lowers the commission rate by the same
    amount. The median is exact and requires at least ``min_peers`` sales with a valid total rate,
    including the sale itself.
    """
    peer_keys = ["subject_name", "rr_dt"]
    sales = materialize(
        select_priced_sales(read_table(spark, source, "operations")).select(
            "row_id", "barcode", *peer_keys, "total"
        )
    )
    medians = materialize(
        compute_exact_medians(sales, peer_keys, "total").filter(
            F.col("n_values") >= min_peers
        )
    )
    return (
        skew_join(sales, medians, peer_keys)
        .filter(F.round(F.col("total") - F.col("median"), 6) > excess)
        .select(*sales.columns, F.col("median").alias("usual_total"))
    )


def match_returns_to_sales(
    spark: SparkSession, source: str, *, max_days: int = 30
) -> DataFrame:
    """As-of join each dated return to the latest sale with the same barcode and retail amount.

    The sale must be on the day of the return or up to ``max_days`` earlier. Only a day's last sale
    can match, so lines are first aggregated to one row per barcode, retail amount and day. Matching
    runs over those rows, which avoids join fan-out between returns and candidate sales.
    """
    operations = read_table(spark, source, "operations")
    join_keys = ["barcode", "retail", "rr_dt"]
    sale_row_id = F.when(F.col("is_sale"), F.col("row_id"))
    daily_trades = (
        dated_lines(operations, OPERATION_TYPES.trades, having=F.col("retail") > 0)
        .filter(F.col("barcode") != "")
        .groupBy(*join_keys)
        .agg(
            F.max(sale_row_id).alias("sale_row_id"),
            F.max_by("pay", sale_row_id).alias("sale_pay"),
            F.some("is_return").alias("has_return"),
        )
    )
    sale = F.when(
        F.isnotnull("sale_row_id"), F.struct("sale_row_id", "sale_pay", "rr_dt")
    )
    as_of_window = (
        Window.partitionBy("barcode", "retail")
        .orderBy("rr_dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        daily_trades.withColumn(
            "sale", F.last(sale, ignorenulls=True).over(as_of_window)
        )
        .withColumn("days_after_sale", F.datediff("rr_dt", "sale.rr_dt"))
        .filter(F.col("has_return") & (F.col("days_after_sale") <= max_days))
        .select(*join_keys, "sale.sale_row_id", "sale.sale_pay", "days_after_sale")
    )
    returns = dated_lines(operations, [OPERATION_TYPES.sale_return]).withColumnRenamed(
        "pay", "return_pay"
    )
    return skew_join(returns, matches, join_keys, "left").select(
        "row_id",
        "barcode",
        "rr_dt",
        "return_pay",
        "sale_row_id",
        "sale_pay",
        "days_after_sale",
    )


def audit_sample_sales(
    spark: SparkSession, source: str, *, per_category: int = 50, seed: int = 0
) -> DataFrame:
    """Return a random sample of the period's sales, stratified by category, for manual payout audits.

    Lines are sampled by a seeded hash of ``row_id``, so the result is deterministic regardless of
    file order and retries. ``weight`` is the number of lines each sampled line represents.
    """
    operations = read_table(spark, source, "operations")
    sales = select_lines(
        operations, OPERATION_TYPES.sales, get_report_period(operations)
    )
    sample_order = [F.xxhash64("row_id", F.lit(seed)), "row_id"]
    sampled_sales = top_n_per_key(sales, "subject_name", sample_order, per_category)
    weights = sales.groupBy("subject_name").agg(
        F.greatest(F.count("*") / per_category, F.lit(1.0)).alias("weight")
    )
    return sampled_sales.join(weights, "subject_name").select(
        "row_id", "subject_name", "barcode", "retail", "pay", "weight"
    )
