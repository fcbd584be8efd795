"""Property-based tests of invariants that hold for any input lines."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takerate.operators.lines import kept_lines
from takerate.operators.mapping import compute_product_totals
from takerate.operators.period import ReportPeriod
from takerate.operators.series import build_dense_panel
from takerate.operators.totals import aggregate_line_totals, merge_totals
from tests.building import LOGISTICS, RETURN, SALE, day, line, table
from tests.comparing import assert_rows

PERIOD = ReportPeriod(day(5), 5)
BARCODES = ["", "B1", "B2", "B3"]

amounts = st.sampled_from([None, "n/a", "0", "-3"]) | st.integers(1, 9999).map(
    "{},5".format
)
line_lists = st.lists(
    st.builds(
        line,
        st.sampled_from(BARCODES),
        st.sampled_from([SALE, RETURN, LOGISTICS]),
        st.integers(1, 5),
        amounts,
        amounts,
        amounts,
    ),
    min_size=5,
    max_size=40,
)
fast_settings = settings(max_examples=4, deadline=None, database=None)


def kept(spark, lines):
    return kept_lines(table(spark, "operations", lines), PERIOD)


@fast_settings
@given(line_lists, line_lists)
def test_merged_partial_totals_match_full_aggregation(spark, left, right):
    left_df, right_df = (
        aggregate_line_totals(kept(spark, part), "barcode") for part in (left, right)
    )
    expected_df = aggregate_line_totals(
        kept(spark, left + right).repartition(3), "barcode"
    )
    assert_rows(merge_totals(left_df.union(right_df), "barcode"), expected_df)


@fast_settings
@given(line_lists)
def test_commission_nets_to_zero_when_every_sale_is_returned(spark, lines):
    paired_lines = [
        row | {"supplier_oper_name": kind} for row in lines for kind in (SALE, RETURN)
    ]
    assert aggregate_line_totals(
        kept(spark, paired_lines)
    ).first().commission_sum == pytest.approx(0)


@fast_settings
@given(line_lists)
def test_complete_unique_barcode_map_preserves_totals(spark, lines):
    barcode_map_df = table(
        spark, "barcode_map", list(zip(BARCODES, "aabc", strict=True))
    )
    product_totals_df = compute_product_totals(kept(spark, lines), barcode_map_df)
    assert_rows(
        merge_totals(product_totals_df), aggregate_line_totals(kept(spark, lines))
    )


@fast_settings
@given(line_lists)
def test_panel_has_every_active_key_on_every_day(spark, lines):
    panel_df = build_dense_panel(
        aggregate_line_totals(kept(spark, lines), "barcode", "rr_dt"), "barcode", PERIOD
    )
    expected = {(row["barcode"], rr_dt, True) for row in lines for rr_dt in PERIOD.days}
    is_filled = F.isnotnull(panel_df.rk + panel_df.spp + panel_df.total)
    assert_rows(panel_df.select("barcode", "rr_dt", is_filled), list(expected))
