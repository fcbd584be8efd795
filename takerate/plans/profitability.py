"""Commission breakdowns and profitability metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.cells import parse_number
from takerate.functions.commission import OPERATION_TYPES, retained_percent, sum_or_zero
from takerate.operators.joins import skew_join
from takerate.operators.keyed import top_n_per_key
from takerate.operators.lines import (
    dated_lines,
    has_valid_rate,
    kept_lines,
    get_report_period,
    select_lines,
)
from takerate.operators.mapping import (
    deduplicate_sheet,
    get_product_links,
    compute_product_totals,
    sum_by_product,
)
from takerate.operators.ordered import with_running_share
from takerate.operators.totals import (
    aggregate_line_totals,
    mean_rate,
    period_metric_exprs,
    merge_agg_exprs,
)
from takerate.sources.tables import read_table, read_tables


def commission_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up period commission by product type and ``se`` (assembled or elementary).

    ``grain`` is ``type_se``, ``type`` or ``all``, and rolled-up columns are null. Products missing
    from the catalog are grouped under ``''``. Means are computed over lines at every grain.
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    grain = (
        F.when(F.grouping("product_type") == 1, "all")
        .when(F.grouping("se") == 1, "type")
        .otherwise("type_se")
    )
    return (
        compute_product_totals(kept_lines(operations), barcode_map)
        .join(deduplicate_sheet(products, "qr", "product_type", "se"), "qr", "left")
        .fillna("")
        .rollup("product_type", "se")
        .agg(grain.alias("grain"), *merge_agg_exprs())
        .select("grain", "product_type", "se", *period_metric_exprs())
    )


def weighted_rate_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's reported mean rate with its effective, amount-weighted rate.

    The two differ because the simple mean weights all lines equally regardless of price and uses a
    rate of 0 for the ``n_zeroed`` lines without a positive retail amount.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    barcode_totals = (
        select_lines(operations, OPERATION_TYPES.trades, get_report_period(operations))
        .groupBy("barcode")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("retail") > 0).alias("n_priced"),
            F.sum("rate").alias("rate_sum"),
            F.count("rate").alias("rate_n"),
            sum_or_zero("retail", has_valid_rate()).alias("retail"),
            sum_or_zero("pay", has_valid_rate()).alias("pay"),
        )
    )
    return sum_by_product(barcode_totals, barcode_map).select(
        "qr",
        "n_lines",
        (F.col("n_lines") - F.col("n_priced")).alias("n_zeroed"),
        F.coalesce(mean_rate(), F.lit(0.0)).alias("rk_avg"),
        retained_percent(F.col("retail"), F.col("pay")).alias("rk_weighted"),
    )


def top_commission_products(
    spark: SparkSession, source: str, *, places: int = 10
) -> DataFrame:
    """Return the top ``places`` catalog products of each type by commission amount.

    Amounts are compared to two decimals, and ties are broken by ascending qr.
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    product_totals = compute_product_totals(kept_lines(operations), barcode_map).join(
        deduplicate_sheet(products, "qr", "product_type", "product"), "qr"
    )
    order_by = [F.round("commission_sum", 2).desc(), "qr"]
    return top_n_per_key(product_totals, "product_type", order_by, places).select(
        "product_type", "place", "qr", "product", "commission_sum"
    )


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's margin after commission, logistics and cost of goods.

    Only the first mapping row of each barcode is used, to avoid double-counting amounts.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    signed_units = F.when(F.col("is_sale"), 1).when(F.col("is_return"), -1)
    barcode_totals = (
        kept_lines(operations)
        .groupBy("barcode")
        .agg(
            F.count(signed_units).alias("n_trades"),
            F.sum(signed_units).alias("units"),
            F.sum(signed_units * F.col("pay")).alias("payout"),
            sum_or_zero("pay", F.col("is_logistics")).alias("logistics"),
        )
    )
    margin = F.col("net_payout") - F.col("logistics_cost") - F.col("goods_cost")
    return (
        barcode_totals.join(
            deduplicate_sheet(barcode_map, "barcode", "qr", "cost_price"), "barcode"
        )
        .withColumn("cost", parse_number(F.col("cost_price")))
        .groupBy("qr")
        .agg(
            sum_or_zero("units").alias("net_units"),
            sum_or_zero("payout").alias("net_payout"),
            sum_or_zero("logistics").alias("logistics_cost"),
            sum_or_zero(F.col("units") * F.col("cost")).alias("goods_cost"),
            sum_or_zero("n_trades", F.isnull("cost")).alias("n_uncosted"),
        )
        .select(
            *("qr", "net_units", "net_payout", "logistics_cost", "goods_cost"),
            margin.alias("margin"),
            "n_uncosted",
        )
    )


def listing_returns_and_logistics(spark: SparkSession, source: str) -> DataFrame:
    """Break down each listing's commission into sales, returns and logistics, with ratios.

    ``return_ratio`` is returns per sale and ``logistics_share`` is logistics cost over revenue.
    Each is null when its denominator is not positive.
    """
    is_sale = F.col("is_sale")
    is_return = F.col("is_return")
    commission_amount = F.col("retail") - F.col("pay")
    listing_totals = (
        kept_lines(read_table(spark, source, "operations"))
        .groupBy("nm_id")
        .agg(
            F.count_if(is_sale).alias("n_sales"),
            F.count_if(is_return).alias("n_returns"),
            sum_or_zero("retail", is_sale).alias("revenue"),
            sum_or_zero(commission_amount, is_sale).alias("sale_commission"),
            sum_or_zero(commission_amount, is_return).alias("return_commission"),
            sum_or_zero("pay", F.col("is_logistics")).alias("logistics_cost"),
        )
    )
    has_revenue = F.round("revenue", 2) > 0
    return listing_totals.withColumns(
        {
            "return_ratio": F.try_divide("n_returns", "n_sales"),
            "logistics_share": F.when(
                has_revenue, F.try_divide("logistics_cost", "revenue")
            ),
        }
    )


def monthly_category_statement(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly and year-to-date commission per category over the full history.

    Each line counts once, regardless of the barcode mapping. ``n_barcodes`` excludes the blank
    barcode.
    """
    lines = dated_lines(read_table(spark, source, "operations"))
    month_start = F.trunc("rr_dt", "month").alias("month_start")
    monthly_totals = (
        aggregate_line_totals(lines, "subject_name", month_start, "barcode")
        .groupBy("subject_name", "month_start")
        .agg(F.count_if(F.col("barcode") != "").alias("n_barcodes"), *merge_agg_exprs())
    )
    ytd_window = Window.partitionBy("subject_name", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.select(
        "subject_name",
        "month_start",
        "n_barcodes",
        *period_metric_exprs(),
        F.sum("commission_sum").over(ytd_window).alias("commission_ytd"),
    )


def revenue_abc_classes(
    spark: SparkSession, source: str, *, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank barcodes by net revenue and assign ABC classes by the cumulative share of prior rows.

    The commission rate matters most for class A. Net revenue is the period's sales minus returns,
    rounded to two decimals. Only barcodes with positive net revenue are ranked, and ties are broken
    by ascending barcode.
    """
    operations = read_table(spark, source, "operations")
    signed_retail = F.when(F.col("is_sale"), F.col("retail")).otherwise(
        -F.col("retail")
    )
    barcode_revenue = (
        select_lines(operations, OPERATION_TYPES.trades, get_report_period(operations))
        .groupBy("barcode")
        .agg(
            F.round(F.sum(signed_retail), 2).alias("net_revenue"),
            F.coalesce(F.avg("rate"), F.lit(0.0)).alias("rk_avg"),
        )
        .filter(F.col("net_revenue") > 0)
    )
    ranked = with_running_share(
        barcode_revenue, [F.desc("net_revenue"), "barcode"], "net_revenue"
    )
    share = F.col("share_before")
    abc_class = F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C")
    return ranked.select(
        "barcode", "place", "net_revenue", share, abc_class.alias("abc_class"), "rk_avg"
    )


def dormant_products(spark: SparkSession, source: str) -> DataFrame:
    """Return catalog products omitted from the report as inactive, with their last sale date.

    The last sale is taken from the full history, and ``idle_days`` counts the days from it to the
    anchor date. Both are null for a product that never sold.
    """
    operations, barcode_map, products = read_tables(
        spark, source, "operations", "barcode_map", "products"
    )
    period = get_report_period(operations)
    barcode_activity = (
        dated_lines(operations)
        .groupBy("barcode")
        .agg(
            F.max("rr_dt").alias("last_day"),
            F.max(F.when(F.col("is_sale"), F.col("rr_dt"))).alias("last_sale_day"),
        )
    )
    product_activity = (
        skew_join(get_product_links(barcode_map), barcode_activity, ["barcode"], "left")
        .groupBy("qr")
        .agg(
            F.count("*").alias("n_barcodes"),
            F.max("last_day").alias("last_day"),
            F.max("last_sale_day").alias("last_sale_day"),
        )
    )
    return (
        deduplicate_sheet(products, "qr", "product")
        .join(product_activity, "qr", "left")
        .filter(F.isnull("last_day") | (F.col("last_day") < period.first_day()))
        .fillna(0, "n_barcodes")
        .withColumn("idle_days", F.datediff(period.last_day(), "last_sale_day"))
        .drop("last_day")
    )
