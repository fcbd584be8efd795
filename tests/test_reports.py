"""Tests for the product and barcode wide reports, using a hand-computed example and variants."""

from collections import defaultdict

import pytest

from takerate.crosscheck import get_query_sql
from takerate.functions.commission import OperationTypes
from takerate.operators.layout import (
    BARCODE_REPORT_LABELS,
    IMAGE_FORMULA,
    PRODUCT_REPORT_LABELS,
)
from takerate.operators.lines import kept_lines
from takerate.plans import reports
from tests.building import LOGISTICS, PENALTY, RETURN, SALE, day, line, table
from tests.comparing import assert_rows, collect_rows, run_sql


def line_with_attributes(barcode, nm_id, sa_name, subject_name, *values) -> dict:
    return line(
        barcode, *values, nm_id=nm_id, sa_name=sa_name, subject_name=subject_name
    )


# The penalty on the 31st sets the anchor date, so the sale on the 1st is just outside the period.
SHOP_TABLES = {
    "operations": [
        line_with_attributes("B1", "100", "art-old", "Old", SALE, 1, "999", "1", "99"),
        line_with_attributes(
            "B1", "100", "art-1", "Mugs", SALE, 2, "1000,00", "800,00", "10"
        ),
        line_with_attributes(
            "B1", "100", "art-1b", "Mugs", SALE, 30, "200", "150", "12,5"
        ),
        line_with_attributes(
            "B1", "100", "art-1", "Mugs", RETURN, 30, "100", "85", "7,5"
        ),
        line_with_attributes(
            "B2", "100", "art-2", "Cups", LOGISTICS, 30, "0", "30", "50"
        ),
        line_with_attributes("B2", "100", "art-2", "Cups", SALE, 30, "", "40", "4"),
        line_with_attributes(
            "B3", "200", "art-3", "Lamps", LOGISTICS, 15, "0", "12,5", "0"
        ),
        line_with_attributes("B4", "300", "art-4", "Rugs", SALE, 15, "400", "280", ""),
        line_with_attributes("B4", "300", "art-4", "Rugs", SALE, 15, "100", "n/a", ""),
        line_with_attributes("B9", "900", "art-9", "Toys", SALE, 20, "50", "45", "2"),
        line_with_attributes(
            "B1", "100", "art-1", "Mugs", PENALTY, 31, "0", "500", "0"
        ),
        line_with_attributes("B1", "100", "art-1", "Mugs", SALE, "", "70", "7", "7"),
    ],
    "barcode_map": [("B1", "Q1"), ("B2", "Q1"), ("B3", "Q2"), ("B4", "Q10")],
    "products": [
        ("Q1", "01.02.2023", "Элементарный", "Kitchen", "Mug", "q1.jpg"),
        ("Q10", "09.09.2023", "Элементарный", "Home", "Rug", "q10.jpg"),
        ("Q7", "10.10.2023", "Элементарный", "Home", "Unsold", ""),
        ("Q2", "05.06.2023", "Сборный", "Light", "Lamp", None),
    ],
    "cards": [
        (
            "100",
            "2023-05-01T10:00:00Z",
            "2024-01-01T10:00:00Z",
            "mug",
            '[{"big":"100.jpg"}]',
        ),
        (
            "200",
            "2023-07-01T10:00:00Z",
            "2024-02-01T10:00:00Z",
            "lamp",
            '[{"url":"200.jpg"}]',
        ),
    ],
}
DAY_COLUMNS = [
    f"{day(n)}_{metric}" for n in range(2, 32) for metric in ("RK", "SPP", "TOTAL")
]
PERIOD_METRIC_COLUMNS = ("commission_sum", "rk_avg", "spp_avg", "kvv")


def select_fields(rows, *columns) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def get_nonzero_days(rows, key) -> list[tuple]:
    daily_metrics = [
        (row[key], n, *(row[f"{day(n)}_{metric}"] for metric in ("RK", "SPP", "TOTAL")))
        for row in rows
        for n in range(2, 32)
    ]
    return [record for record in daily_metrics if record[2:] != (0.0, 0.0, 0.0)]


def test_product_report(spark, make_source):
    report_df = reports.report_by_qr(spark, make_source(**SHOP_TABLES))
    rows = report_df.collect()

    assert (
        report_df.columns == [*PRODUCT_REPORT_LABELS, *DAY_COLUMNS]
        and len(report_df.columns) == 101
    )
    assert select_fields(rows, "qr", "product", "link_photo", "product_image") == [
        ("Q1", "Mug", "q1.jpg", IMAGE_FORMULA),
        ("Q10", "Rug", "q10.jpg", IMAGE_FORMULA),
        ("Q2", "Lamp", "", IMAGE_FORMULA),
    ]
    assert_rows(
        select_fields(rows, "qr", *PERIOD_METRIC_COLUMNS),
        [
            ("Q1", 205.0, 15.0, 8.5, 23.5),
            ("Q10", 120.0, 30.0, 0.0, 0.0),
            ("Q2", -12.5, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows(
        get_nonzero_days(rows, "qr"),
        [
            ("Q1", 2, 20.0, 10.0, 30.0),
            ("Q1", 30, 40 / 3, 8.0, 64 / 3),
            ("Q10", 15, 30.0, 0.0, 0.0),
        ],
    )


def test_barcode_report(spark, make_source):
    report_df = reports.report_by_barcode(spark, make_source(**SHOP_TABLES))
    rows = report_df.collect()

    assert (
        report_df.columns == [*BARCODE_REPORT_LABELS, *DAY_COLUMNS]
        and len(report_df.columns) == 110
    )
    columns = (
        "barcode",
        "qr",
        "product",
        "nmid",
        "subject_name",
        "sa_name",
        "photo_link",
        "account",
    )
    assert select_fields(rows, *columns) == [
        ("B1", "Q1", "Mug", "100", "Mugs", "art-1", "100.jpg", ""),
        ("B2", "Q1", "Mug", "100", "Mugs", "art-2", "100.jpg", ""),
        ("B3", "Q2", "Lamp", "200", "Lamps", "art-3", "200.jpg", ""),
        ("B4", "Q10", "Rug", "", "Rugs", "art-4", "", ""),
        ("B9", "", "", "", "Toys", "art-9", "", ""),
    ]
    assert_rows(
        select_fields(rows, "barcode", *PERIOD_METRIC_COLUMNS),
        [
            ("B1", 235.0, 20.0, 10.0, 30.0),
            ("B2", -30.0, 0.0, 4.0, 4.0),
            ("B3", -12.5, 0.0, 0.0, 0.0),
            ("B4", 120.0, 30.0, 0.0, 0.0),
            ("B9", 5.0, 10.0, 2.0, 12.0),
        ],
    )
    assert_rows(
        get_nonzero_days(rows, "barcode"),
        [
            ("B1", 2, 20.0, 10.0, 30.0),
            ("B1", 30, 20.0, 10.0, 30.0),
            ("B2", 30, 0.0, 4.0, 4.0),
            ("B4", 15, 30.0, 0.0, 0.0),
            ("B9", 20, 10.0, 2.0, 12.0),
        ],
    )


def test_duplicate_mapping_double_counts_lines_but_duplicate_product_does_not(
    spark, make_source
):
    overrides = {
        "barcode_map": [*SHOP_TABLES["barcode_map"], ("B1", "Q1")],
        "products": [*SHOP_TABLES["products"], ("Q1", "", "", "", "Later copy")],
    }
    first_row = reports.report_by_qr(
        spark, make_source(**SHOP_TABLES | overrides)
    ).first()
    assert (first_row.qr, first_row["product"], first_row.commission_sum) == (
        "Q1",
        "Mug",
        440.0,
    )


def test_reports_are_empty_when_no_line_has_a_valid_date(spark, make_source):
    source = make_source(**SHOP_TABLES | {"operations": [line(on=""), line(on="junk")]})
    qr_df = reports.report_by_qr(spark, source)
    barcode_df = reports.report_by_barcode(spark, source)

    assert (qr_df.collect(), qr_df.columns) == ([], list(PRODUCT_REPORT_LABELS))
    assert (barcode_df.collect(), barcode_df.columns) == (
        [],
        list(BARCODE_REPORT_LABELS),
    )


def test_period_and_operation_types_are_configurable(spark, make_source):
    op_types = ["sold", "sold", "returned", "shipped", SALE, "sold"]
    lines = [
        line(kind=op_type, on=n)
        for op_type, n in zip(op_types, [7, 8, 9, 10, 10, 11], strict=True)
    ]
    prepared_df = reports.prepare_operations(
        spark,
        make_source(operations=lines),
        days=3,
        anchor=day(10),
        types=OperationTypes("sold", "returned", "shipped"),
    )
    assert_rows(
        prepared_df.select("row_id", "contribution"),
        [(2, 20.0), (3, -20.0), (4, -80.0)],
    )


def test_day_first_dates_are_parsed_only_with_explicit_format(spark, make_source):
    source = make_source(
        operations=[line(on="05.03.2024"), line(on=1), line(on="31.02.2024")]
    )
    prepared_df = reports.prepare_operations(spark, source, day_format="dd.MM.yyyy")

    assert_rows(prepared_df.select("rr_dt"), [(day(5),), (day(1),)])
    assert_rows(reports.prepare_operations(spark, source).select("rr_dt"), [(day(1),)])


def test_already_typed_columns_are_accepted(spark):
    lines_df = table(spark, "operations", [line(pay="80.5"), line(pay="NaN")])
    partly_typed_df = lines_df.withColumns(
        {
            "rr_dt": lines_df.rr_dt.cast("date"),
            "ppvz_for_pay": lines_df.ppvz_for_pay.cast("double"),
        }
    )
    assert_rows(
        kept_lines(partly_typed_df).select("rr_dt", "rate"),
        [(day(1), 19.5), (day(1), None)],
    )


def test_matrix_key_and_metric_are_configurable(spark, make_source):
    source = make_source(**SHOP_TABLES)
    matrix_df = reports.category_rate_matrix(spark, source, key="qr", metric="spp")
    expected = [("Q1", 10.0, 8.0, 0.0), ("Q10", 0.0, 0.0, 0.0), ("Q2", 0.0, 0.0, 0.0)]

    assert_rows(matrix_df.select("qr", "d01", "d29", "d30"), expected)
    with pytest.raises(ValueError, match="rk, spp, total"):
        reports.category_rate_matrix(spark, source, metric="margin")


def expected_rows_by_key(source, query, key_index=0) -> dict[str, tuple]:
    return {
        row[key_index]: row
        for row in collect_rows(run_sql(source, get_query_sql(query)))
    }


def expected_days_by_key(source, panel_query) -> dict[str, tuple]:
    metrics_by_key = defaultdict(tuple)
    for key, _, *metrics in sorted(
        collect_rows(run_sql(source, get_query_sql(panel_query)))
    ):
        metrics_by_key[key] += tuple(metrics)
    return metrics_by_key
