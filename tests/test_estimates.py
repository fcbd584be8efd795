"""Compare approximate aggregations and samples with exact results."""

import bisect
import statistics

import pytest

from takerate.plans.claims import audit_sample_sales
from takerate.plans.sketches import (
    approx_active_barcodes,
    approx_busiest_barcodes,
    approx_rate_quantiles,
)
from takerate.sinks.tables import write_table
from takerate.sources.tables import read_table
from tests.comparing import query_rows, assert_rows, collect_rows


@pytest.fixture(params=["messy_source", "large_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, source):
    rates = dict(
        query_rows(
            source,
            """SELECT subject_name, list(rate ORDER BY rate) FROM dated_lines
            WHERE is_trade AND retail > 0 AND pay IS NOT NULL GROUP BY ALL""",
        )
    )
    estimates = collect_rows(approx_rate_quantiles(spark, source))

    assert_rows(
        [row[:2] for row in estimates], [(name, len(v)) for name, v in rates.items()]
    )
    for name, n_lines, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert (
                bisect.bisect_left(rates[name], estimate - 1e-9) / n_lines
                <= probability + 0.01
            )
            assert (
                bisect.bisect_right(rates[name], estimate + 1e-9) / n_lines
                >= probability - 0.01
            )


def test_active_barcode_counts_are_within_five_percent(spark, source):
    exact = query_rows(
        source,
        """SELECT rr_dt, count(*), count(DISTINCT barcode),
            len(list_distinct(flatten(
                list(list(DISTINCT barcode)) OVER (ORDER BY rr_dt RANGE INTERVAL 29 DAYS PRECEDING)
            )))
        FROM dated_lines GROUP BY rr_dt ORDER BY rr_dt""",
    )
    estimates = sorted(collect_rows(approx_active_barcodes(spark, source)))

    for estimate, expected in zip(estimates, sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_busiest_barcodes_include_heavy_hitters_and_exclude_rare_barcodes(
    spark, source
):
    exact = query_rows(
        source,
        """SELECT supplier_oper_name, barcode, count(*),
            (sum(count(*)) OVER (PARTITION BY supplier_oper_name))::BIGINT
        FROM lines WHERE is_reported GROUP BY supplier_oper_name, barcode""",
    )
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_busiest_barcodes(spark, source))
    }

    assert estimates.keys() <= {row[:2] for row in exact if row[2] >= 0.0025 * row[3]}
    for *key, n_lines, type_total in exact:
        if n_lines >= 0.005 * type_total or tuple(key) in estimates:
            assert estimates[*key] == (
                pytest.approx(n_lines, abs=0.0025 * type_total),
                type_total,
            )


def test_audit_sample_is_uniform_with_expected_sizes_and_weights(spark, source):
    sales = query_rows(
        source,
        """SELECT row_id, subject_name, barcode, retail, pay, count(*) OVER category,
            row_number() OVER (category ORDER BY row_id)
        FROM kept_lines WHERE is_sale WINDOW category AS (PARTITION BY subject_name)""",
    )
    sample_df = audit_sample_sales(spark, source)
    sampled_ids = {row_id for (row_id,) in collect_rows(sample_df.select("row_id"))}
    sampled_sales = [sale for sale in sales if sale[0] in sampled_ids]

    assert_rows(
        sample_df, [(*values, n / min(n, 50)) for *values, n, _ in sampled_sales]
    )
    sizes = {(sale[1], min(sale[5], 50)) for sale in sales}
    assert_rows(sample_df.groupBy("subject_name").count(), list(sizes))
    mean_relative_rank = statistics.fmean(
        (rank - 0.5) / n for *_, n, rank in sampled_sales
    )
    assert abs(mean_relative_rank - 0.5) <= 2 / len(sampled_sales) ** 0.5


def test_audit_sample_ignores_file_order(spark, messy_source, target):
    write_table(read_table(spark, messy_source).repartition(5), target, "operations")
    assert_rows(
        audit_sample_sales(spark, target), audit_sample_sales(spark, messy_source)
    )
