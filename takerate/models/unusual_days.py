"""Detect anomalous days by scoring each product's daily signals against its own baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.commission import sum_or_zero, total_rate
from takerate.operators.lines import dated_lines, has_valid_total
from takerate.operators.mapping import sum_by_product
from takerate.sources.tables import read_tables

# Each signal is a mean over a subset of a day's lines, mapped here to its sample size column.
LEVEL_SIGNALS = {"total": "n_priced", "discount": "n_priced"}
SHARE_SIGNALS = {"return_share": "n_trades", "logistics_share": "n_lines"}
SIGNALS = LEVEL_SIGNALS | SHARE_SIGNALS

# Converts a median absolute deviation to a standard deviation, assuming Gaussian noise.
MAD_TO_SIGMA = 1.4826
# Floor on the per-line standard deviation, in percentage points, even for very stable products.
MIN_POINTS = 1.0


def score_unusual_days(
    spark: SparkSession, source: str, *, threshold: float = 6.0, min_days: int = 7
) -> DataFrame:
    """Return four signals, an anomaly ``score`` and its ``main_signal`` per product and active day.

    The signals are the mean rate with the discount added back (``total``), the mean ``discount``,
    the share of returns among trades and the share of logistics among all lines. Each is converted
    to a z-score, in standard errors from the product's baseline, so small samples weigh less.
    The score is the Euclidean norm of the z-scores. ``is_unusual`` is set when the score exceeds
    ``threshold`` and the product has at least ``min_days`` active days.
    """
    operations, barcode_map = read_tables(spark, source, "operations", "barcode_map")
    daily_totals = sum_by_product(
        _aggregate_signals(dated_lines(operations)), barcode_map, "rr_dt"
    )
    z_score_structs = [
        F.struct(F.col(f"{s}_z").alias("z"), F.lit(s).alias("signal")) for s in SIGNALS
    ]
    score = F.sqrt(sum(F.col(f"{signal}_z") ** 2 for signal in SIGNALS))
    return _with_z_scores(daily_totals).select(
        *("qr", "rr_dt", "n_lines", *SIGNALS),
        score.alias("score"),
        F.greatest(*z_score_structs)["signal"].alias("main_signal"),
        ((score > threshold) & (F.col("n_days") >= min_days)).alias("is_unusual"),
    )


def _aggregate_signals(lines: DataFrame) -> DataFrame:
    is_priced = ~F.col("is_logistics") & has_valid_total()
    return lines.groupBy("barcode", "rr_dt").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("is_logistics")).alias("n_trades"),
        F.count_if(is_priced).alias("n_priced"),
        sum_or_zero(total_rate(F.col("rate"), F.col("spp")), is_priced).alias(
            "total_sum"
        ),
        sum_or_zero("spp", is_priced).alias("discount_sum"),
        F.count_if("is_return").alias("return_share_sum"),
        F.count_if("is_logistics").alias("logistics_share_sum"),
    )


def _with_z_scores(daily_totals: DataFrame) -> DataFrame:
    """Add each signal and its absolute z-score against the product's baseline, as ``SIGNAL_z``."""
    product_window = Window.partitionBy("qr")
    values = {}
    baselines = {}
    deviations = {}
    z_scores = {}
    for signal, count_col in SIGNALS.items():
        baseline = F.col(f"{signal}_normal")
        deviation = F.col(f"{signal}_gap")
        values[signal] = F.try_divide(f"{signal}_sum", count_col)
        if signal in SHARE_SIGNALS:
            # Low-volume products have no returns on most days, so the median would be zero.
            successes = F.sum(f"{signal}_sum").over(product_window)
            trials = F.sum(count_col).over(product_window)
            baselines[f"{signal}_normal"] = (successes + 1) / (trials + 2)
            min_sigma = F.sqrt(baseline * (1 - baseline))
        else:
            baselines[f"{signal}_normal"] = F.median(signal).over(product_window)
            min_sigma = F.lit(MIN_POINTS)
        deviations[f"{signal}_gap"] = F.abs(F.col(signal) - baseline) * F.sqrt(
            count_col
        )
        sigma = F.greatest(
            MAD_TO_SIGMA * F.median(deviation).over(product_window), min_sigma
        )
        z_scores[f"{signal}_z"] = F.coalesce(deviation / sigma, F.lit(0.0))
    daily_stats = (
        daily_totals.withColumns(values).withColumns(baselines).withColumns(deviations)
    )
    return daily_stats.withColumns(
        {**z_scores, "n_days": F.count("*").over(product_window)}
    )
