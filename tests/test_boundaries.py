"""Boundary cases with hand-computed expected results for each analysis and data quality check.

The default ``line()`` is a sale of 100 with a payout of 80 and a 5% discount, which gives a
commission rate of 20% and a total rate of 25%.
"""

import pytest

from takerate.catalog import discover_batch_commands
from tests.building import LOGISTICS, PENALTY, RETURN, SALE, day, line, make_timestamp
from tests.comparing import assert_rows, collect_rows

QUERIES = discover_batch_commands()
BARCODE_MAP_ROWS = [("B1", "Q1", "30"), ("B2", "Q2", ""), ("B3", "Q3", "")]
ROLLUP_GRAINS = [("type_se", "", ""), ("type", "", None), ("all", None, None)]
AMOUNT_COLUMNS = ("retail_amount", "ppvz_spp_prc")


def make_case(name, lines, expected, columns="*", **tables):
    tables = {"operations": lines, "barcode_map": BARCODE_MAP_ROWS, **tables}
    return pytest.param(name, tables, columns.split(), expected, id=name)


CASES = [
    make_case(
        "commission_rollup",
        [line(), line(), line("B2", pay="50"), line("B9")],
        [(*grain, 90.0, 30.0, 5.0, 35.0) for grain in ROLLUP_GRAINS],
    ),
    make_case(
        "weighted_rate_gap",
        [line(), line(retail="300", pay="180"), line(retail="0"), line(pay="")],
        [("Q1", 4, 1, 20.0, 35.0)],
    ),
    make_case(
        "top_commission_products",
        [line(f"B{n}", pay="79,999" if n == 9 else "80") for n in range(11)],
        list(enumerate(["Q0", "Q1", "Q10", *(f"Q{n}" for n in range(2, 9))], 1)),
        "place qr",
        barcode_map=[(f"B{n}", f"Q{n}") for n in range(11)],
        products=[(f"Q{n}",) for n in range(11)],
    ),
    make_case(
        "product_margin",
        [line(), line(), line(kind=RETURN), line(kind=LOGISTICS, pay="7"), line("B2")],
        [("Q1", 1, 80.0, 7.0, 30.0, 43.0, 0), ("Q2", 1, 80.0, 0.0, 0.0, 80.0, 1)],
    ),
    make_case(
        "listing_returns_and_logistics",
        [
            line(retail="0,004", pay=""),
            line(kind=LOGISTICS),
            line(kind=RETURN, nm_id="N"),
        ],
        [("", 1, 0, 0.004, 0.0, 0.0, 80.0, 0.0, None)]
        + [("N", 0, 1, 0.0, 0.0, 20.0, 0.0, None, None)],
    ),
    make_case(
        "monthly_category_statement",
        [
            line(on=on)
            for on in ("2023-12-31", "2024-01-01", "2024-01-31", "2024-03-01")
        ],
        [(day(-90), 20.0, 20.0), (day(-59), 40.0, 40.0), (day(1), 20.0, 60.0)],
        "month_start commission_sum commission_ytd",
    ),
    make_case(
        "revenue_abc_classes",
        [line(f"B{n}", retail=str(n)) for n in (80, 15, 5, 0)],
        [("B80", 0.0, "A"), ("B15", 0.8, "B"), ("B5", 0.95, "C")],
        "barcode share_before abc_class",
    ),
    make_case(
        "dormant_products",
        [line(on=1), line("B2", LOGISTICS, on=2), line(kind=PENALTY, on=31)],
        [("Q1", "", 1, day(1), 30), ("Q9", "", 0, None, None)],
        products=[("Q1",), ("Q2",), ("Q9",)],
    ),
    make_case(
        "period_over_period",
        [
            line(on=31),
            line(on=30, pay="90"),
            line("B2", on=1),
            line("B3", on=0),
            line("B3", on=60),
        ],
        [
            ("Q1", "both", 20.0, 10.0),
            ("Q2", "lost", None, 20.0),
            ("Q3", "new", 20.0, None),
        ],
        "qr status commission_now commission_before",
    ),
    make_case(
        "rate_mix_decomposition",
        [
            line(),
            line(on=31),
            line("B3"),
            *(line("B2", on=n, pay="60") for n in (1, 31, 31, 31)),
        ],
        [("", 2, 30.0, 30.0, 35.0)],
    ),
    make_case(
        "rolling_week_rates",
        [line(on=-5), line(on=-6, pay="0"), line(on=30, pay="60")],
        [
            (day(1), 1, 20.0),
            *((day(n), 0, None) for n in range(2, 30)),
            (day(30), 1, 40.0),
        ],
        "rr_dt n_lines rk_week",
    ),
    make_case(
        "daily_rate_jumps",
        [
            line(on=1),
            line(on=2, spp=""),
            line(on=3, pay="75"),
            line(on=4, pay="70,001"),
        ],
        [("B1", day(3), 30.0, day(1), 25.0)],
    ),
    make_case(
        "sales_gaps",
        [line(on=1), line(on=8), line(on=16), line(kind=RETURN, on=23)],
        [("B1", day(9), day(15), 7, False), ("B1", day(17), day(23), 7, True)],
    ),
    make_case(
        "card_edit_effect",
        [line(nm_id="N", on=n, pay=str(100 - n)) for n in (2, 3, 10, 17, 18)],
        [("N", day(10), 1, 1, 3.0, 17.0)],
        card_feed=[
            ("N", make_timestamp(10, hour=0)),
            ("N", make_timestamp(10, hour=23)),
        ],
    ),
    make_case(
        "discount_pass_through",
        [
            line(subject_name="ab"[n // 10], spp=str(n), pay=str(70 + 2 * n))
            for n in range(19)
        ],
        [("a", 10, -2.0, 30.0, 0.0)],
    ),
    make_case(
        "tariff_change_days",
        [
            line(subject_name="ab"[n // 14], on=n, pay="80" if n < 7 else "70")
            for n in range(27)
        ],
        [("a", day(7), 25.0, 35.0)],
    ),
    make_case(
        "listing_day_effects",
        [
            line(nm_id=str(n), on=on, pay=str(100 - n - on))
            for n in (10, 20)
            for on in (1, 5)
        ],
        [
            (str(n), day(on), n + on + 0.0, n + 3.0, on - 3.0)
            for n in (10, 20)
            for on in (1, 5)
        ],
    ),
    make_case(
        "line_funnel",
        [line("B9", PENALTY, on) for on in ("", " ", 1, 31)]
        + [line(f"B{n}", on=2) for n in "129"],
        [
            (outcome, 1)
            for outcome in (
                "undated",
                "malformed_date",
                "before_window",
                "ignored_type",
            )
        ]
        + [("reported", 1), ("unknown_product", 1), ("unmapped", 1)],
        "fate n_lines",
        products=[("Q1",)],
    ),
    make_case(
        "cell_quality_profile",
        [
            line(pay=pay, loaded_at=make_timestamp(5, hour=23))
            for pay in (None, "", "n/a", " ", "1,5")
        ],
        [(day(5), name, 5, 0, 0, None) for name in ("rr_dt", *AMOUNT_COLUMNS)]
        + [(day(5), "ppvz_for_pay", 5, 2, 2, " ")],
    ),
    make_case(
        "reconcile_reports",
        [line(), line("B9", pay="99")],
        [(day(1), 21.0, 41.0, 1.0, 20.0, 20.0)],
        barcode_map=[("B1", "Q1"), ("B1", "Q2")],
        products=[("Q1",), ("Q1",)],
    ),
    make_case(
        "ignored_charges",
        [
            line(),
            line("", f" {SALE.upper()}", pay=""),
            line(kind=SALE.replace("о", "o")),
        ],
        [(1, 0, 0.0, SALE), (1, 1, 80.0, None)],
        "n_lines n_barcodes pay_sum resembles",
    ),
    make_case(
        "late_arrival_profile",
        [line(on=on, loaded_at=make_timestamp(5, hour=23)) for on in (6, 5, 5, 4)],
        [(SALE, -1, 1, 0.25), (SALE, 0, 2, 0.75), (SALE, 1, 1, 1.0)],
    ),
    make_case(
        "restated_period_summary",
        [
            line(loaded_at=make_timestamp(33)),
            line(pay="60", loaded_at=make_timestamp(33, hour=4)),
            line(on=2),
        ],
        [("B1", 1, 20.0, 60.0, 20.0, 30.0)],
    ),
    make_case(
        "load_default_sheet",
        [],
        [("w", "z", 1, 1, "a", "x"), ("w", "z", 1, 2, "", "")],
        sheet_rows=[("w", "z", ["a", None]), ("w", "a", ["b"]), ("w", "z", ["x"])]
        + [("v", "first", ["a"]), ("v", "next", ["a"]), ("v", "next", ["x"])],
    ),
    make_case(
        "validate_sheet_headers",
        [],
        [
            ("match", "repeated_columns", "qr", 2, 1),
            ("cards", "missing_columns", "", 0, 0),
        ]
        + [(name, "no_tab", "", 0, 0) for name in ("operations", "products")],
        "tab_name status repeated_columns n_rows n_ragged",
        sheet_rows=[
            ("w", "match", cells) for cells in (["qr", "barcode", "qr"], [], [*"abc"])
        ]
        + [("w", "cards", ["nmid", "createdAt", "updatedAt", "photos"])],
    ),
    make_case(
        "overcharged_sales",
        [line(pay=pay) for pay in ("80", "80", "80", "75", "74,99")]
        + [line(on=2, pay=pay) for pay in ("80", "80", "80", "0")],
        [(5, "B1", "", day(1), 30.01, 25.0)],
    ),
    make_case(
        "match_returns_to_sales",
        [
            line(),
            line(retail="100,0"),
            *(line(kind=RETURN, on=on) for on in (0, 1, 31, 32)),
        ],
        [(3, None, None), (4, 2, 0), (5, 2, 30), (6, None, None)],
        "row_id sale_row_id days_after_sale",
    ),
]


@pytest.mark.parametrize(("name", "tables", "columns", "expected"), CASES)
def test_boundary_case_returns_expected_rows(
    spark, make_source, name, tables, columns, expected
):
    assert_rows(QUERIES[name](spark, make_source(**tables)).select(*columns), expected)


def test_keys_are_sorted_lexicographically(spark, spark_settings, make_source):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = ["", "Q1", "Q10", "Q2", "a", "Я"]
    source = make_source(
        operations=[line()], barcode_map=[("B1", qr) for qr in reversed(keys)]
    )
    assert [
        row[0] for row in collect_rows(QUERIES["sort_rows_by_key"](spark, source))
    ] == keys
