"""Estimate the marketplace payout for a sale.

The model mirrors the tariff structure::

    rate = category level + listing offset + slope * discount

Category levels are estimated from the most recent trading days, so they track tariff changes.
Offsets use the full history. Both are medians of daily values, which makes them robust to outliers.
With one parameter per listing, the model is stored as a set of tables and applied with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.commission import OPERATION_TYPES
from takerate.operators.joins import salted_join, skew_join
from takerate.operators.keyed import top_n_per_key
from takerate.operators.lines import (
    dated_lines,
    has_valid_rate,
    get_report_period,
    select_lines,
)
from takerate.session import checkpoint, make_scratch_path
from takerate.sinks.tables import write_table
from takerate.sources.tables import read_table, read_tables

LEVEL_DAYS = 7
# Prior: each point of discount lowers commission by a point. Dominates when discounts vary little.
PRIOR_SLOPE = -1.0
PRIOR_WEIGHT = 100.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _weighted_mean(value_col: str) -> Column:
    return F.sum(F.col(value_col) * F.col("n")) / F.sum("n")


@dataclass(frozen=True)
class PayoutModel:
    """Parameter tables: one ``overall`` row, plus a row per training category and listing."""

    overall: DataFrame
    categories: DataFrame
    listings: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> PayoutModel:
        """Fit the model on typed sales that have a date and a valid rate."""
        rate = _clamp(F.col("rate"), -100, 100)
        spp = _clamp(F.col("spp"), 0, 100)
        listing_daily = checkpoint(
            sales.groupBy("subject_name", "nm_id", "rr_dt").agg(
                F.count("*").alias("n"),
                F.avg(rate).alias("mean_rate"),
                F.avg(spp).alias("discount"),
                F.regr_sxx(rate, spp).alias("sxx"),
                F.regr_sxy(rate, spp).alias("sxy"),
            )
        )
        # Estimate the slope within each listing and day, so tariff differences do not confound it.
        pooled_stats = listing_daily.agg(
            F.sum("sxx"), F.sum("sxy"), F.avg("discount")
        ).first()
        sxx, sxy, mean_discount = (value or 0.0 for value in pooled_stats)
        slope = (sxy + PRIOR_SLOPE * PRIOR_WEIGHT) / (sxx + PRIOR_WEIGHT)
        listing_daily = listing_daily.fillna(mean_discount, "discount").withColumn(
            "own_level", F.col("mean_rate") - slope * F.col("discount")
        )

        category_daily = listing_daily.groupBy("subject_name", "rr_dt").agg(
            _weighted_mean("own_level").alias("level"),
            _weighted_mean("discount").alias("usual_spp"),
        )
        categories = (
            top_n_per_key(category_daily, "subject_name", [F.desc("rr_dt")], LEVEL_DAYS)
            .groupBy("subject_name")
            .agg(
                F.median("level").alias("level"),
                F.median("usual_spp").alias("usual_spp"),
            )
        )
        listings = (
            skew_join(listing_daily, category_daily, ["subject_name", "rr_dt"])
            .groupBy("subject_name", "nm_id")
            .agg(F.median(F.col("own_level") - F.col("level")).alias("offset"))
        )
        overall = listing_daily.agg(
            _weighted_mean("own_level").alias("level"),
            F.lit(mean_discount).alias("usual_spp"),
            F.lit(slope).alias("slope"),
        )
        return cls(overall, categories, listings)

    def save(self, path: str) -> None:
        for name, table in vars(self).items():
            write_table(table, path, name)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PayoutModel:
        return cls(*read_tables(spark, path, "overall", "categories", "listings"))

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``expected_pay``. Unseen keys fall back to category, then overall, parameters."""
        overall = self.overall.first()
        joined = salted_join(sales, self.listings, ["subject_name", "nm_id"], "left")
        joined = salted_join(
            joined, self.categories, ["subject_name"], "left", counted_on=sales
        )
        discount = F.coalesce(
            _clamp(F.col("spp"), 0, 100), "usual_spp", F.lit(overall.usual_spp)
        )
        level = F.coalesce("level", F.lit(overall.level)) + F.coalesce(
            "offset", F.lit(0.0)
        )
        rate = _clamp(level + overall.slope * discount, -100, 100)
        expected_pay = F.col("retail") * (1 - rate / 100)
        return joined.select(*sales.columns, expected_pay.alias("expected_pay"))


def estimate_payouts(
    spark: SparkSession, source: str, target: str | None = None, *, recent_days: int = 7
) -> DataFrame:
    """Estimate payouts for recent sales using a model trained on earlier sales.

    The model is saved to ``target`` and reloaded for scoring.
    """
    operations = read_table(spark, source, "operations")
    target = target or make_scratch_path(spark, "payout-model")
    recent_period = get_report_period(operations, recent_days)
    is_training_row = has_valid_rate() & (F.col("rr_dt") < recent_period.first_day())
    PayoutModel.fit(
        dated_lines(operations, OPERATION_TYPES.sales, having=is_training_row)
    ).save(target)

    recent_sales = select_lines(
        operations, OPERATION_TYPES.sales, recent_period, having=F.col("retail") > 0
    )
    scored = PayoutModel.load(spark, target).score(recent_sales)
    return scored.select("row_id", "retail", "pay", "expected_pay")
