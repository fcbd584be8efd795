"""Tests for settlement line repair and atomic publishing of report exports."""

import pytest

from takerate.jobs import workbook_reports
from takerate.jobs.export import export_labelled_reports
from takerate.jobs.nightly import (
    get_published_export,
    get_published_report,
    run_nightly,
)
from takerate.jobs.repair import repair_settlement_lines
from takerate.jobs.workbook_reports import publish_workbook_reports, get_published_dir
from takerate.plans.reports import report_by_qr
from takerate.plans.workbooks import EXPECTED_TABS
from takerate.sinks import exports
from takerate.sinks.exports import ReportExport
from takerate.sources.tables import LINE_COLUMNS, read_table, with_table_overrides
from tests.building import PENALTY, RETURN, SALE, day, line, table
from tests.comparing import assert_rows
from tests.failing import stopping_at
from tests.stored import read_csv_rows, list_data_files

SHOP_TABLES = {
    "operations": [
        line("B1", on=25, nm_id="N1"),
        line("B2", on=2),
        line("B2", on=-9),
        line("B3"),
    ],
    "barcode_map": [("B1", "Q1"), ("B1", "Q1"), ("B2", "Q2")],
    "products": [("Q1", "", "", "", 'Mug, "large"\nblue', "photo"), ("Q2",)],
    "cards": [("N1", "", "", "", '[{"big":"b"}]')],
}


def test_failed_export_preserves_both_previous_reports(spark, make_source, target):
    export = ReportExport(spark, target)
    export_labelled_reports(spark, make_source(**SHOP_TABLES), target)
    previous_reports = [read_csv_rows(export.path(key)) for key in ("qr", "barcode")]

    new_source = make_source(
        **SHOP_TABLES | {"operations": [line(on=60)], "products": []}
    )
    with stopping_at(exports, "write_sheet", call_no=2):
        export_labelled_reports(spark, new_source, target)
    with pytest.raises(Exception, match="qr 'Q1' is not in products"):
        export_labelled_reports(spark, new_source, target, strict=True)
    assert [
        read_csv_rows(export.path(key)) for key in ("qr", "barcode")
    ] == previous_reports
    assert max(export.labels().collect()).label == f"{day(25)}_TOTAL"

    labels_df = export_labelled_reports(spark, new_source, target, header=False)
    assert (max(labels_df.collect()).label, read_csv_rows(export.path("qr"))) == (
        f"{day(60)}_TOTAL",
        [],
    )


def test_nightly_run_supports_day_first_dates_and_products_override(
    spark, make_source, tmp_path, target
):
    day_first_lines = [
        row | {"rr_dt": ".".join(row["rr_dt"].split("-")[::-1])}
        for row in SHOP_TABLES["operations"]
    ]
    table(spark, "products", SHOP_TABLES["products"]).write.parquet(
        f"{tmp_path}/goods.parquet"
    )
    source = make_source(
        **SHOP_TABLES | {"operations": day_first_lines, "products": []}
    )
    source = with_table_overrides(source, products=f"{tmp_path}/goods.parquet")

    run_nightly(spark, source, target, day_format="dd.MM.yyyy", export=True)
    expected_df = report_by_qr(spark, make_source(**SHOP_TABLES))
    assert_rows(get_published_report(spark, target, "qr").read(), expected_df)
    exported_rows = read_csv_rows(get_published_export(spark, target).path("qr"))
    assert [row[0] for row in exported_rows] == ["#QR", "Q1", "Q2"]
    assert exported_rows[0][-1] == expected_df.columns[-1]


def workbook(name, lines, mappings, has_cards=True):
    tabs = {
        "operations": [
            LINE_COLUMNS,
            *([row.get(column) for column in LINE_COLUMNS] for row in lines),
        ],
        "match": [EXPECTED_TABS["match"], *mappings],
        "cards": [EXPECTED_TABS["cards"], ("N1", "", "", '[{"big":"b"}]')] * has_cards,
    }
    return [(name, tab, list(cells)) for tab, rows in tabs.items() for cells in rows]


def test_each_workbook_is_published_or_keeps_its_previous_export(
    spark, make_source, target
):
    def publish(*workbooks):
        source = make_source(
            sheet_rows=sum(workbooks, []), products=SHOP_TABLES["products"]
        )
        return publish_workbook_reports(spark, source, target)

    def read_published_rows(sheet_name, workbook_name):
        rows = read_csv_rows(f"{get_published_dir(spark, target)}/{sheet_name}.csv")
        return [row[1:] for row in rows if row[0] == workbook_name]

    result_df = publish(
        workbook("shop", SHOP_TABLES["operations"], SHOP_TABLES["barcode_map"]),
        workbook("dotted", [line(on="05.01.2024")], [("B1", "Q2")], has_cards=False),
        workbook("idle", [line(on=1), line(kind=PENALTY, on=31)], []),
    )
    null_stats = (None,) * 5
    assert_rows(
        result_df,
        [
            ("shop", "qr", "published", day(25), 2, 1, 60.0, 50.0),
            ("shop", "barcode", "published", day(25), 3, 1, 80.0, 75.0),
            ("dotted", "qr", "published", day(-55), 1, 0, 20.0, 25.0),
            ("dotted", "barcode", "bad_sheets", *null_stats),
            *(("idle", key, "empty", *null_stats) for key in ("qr", "barcode")),
        ],
    )
    export_labelled_reports(spark, make_source(**SHOP_TABLES), f"{target}-alone")
    for key in ("barcode", "qr"):
        header, *rows = read_csv_rows(ReportExport(spark, f"{target}-alone").path(key))
        assert read_published_rows(f"report_by_{key}", "shop") == rows
        assert [
            label for _, label in read_published_rows(f"labels_by_{key}", "shop")
        ] == header

    invalid_qr_workbook = workbook("shop", [line(on=40)], [("B1", "q1"), ("B1", "")])
    with stopping_at(workbook_reports, "_export", call_no=2):
        publish(invalid_qr_workbook)
    assert len(read_published_rows("report_by_barcode", "shop")) == 3
    qr_files = {path for path in list_data_files(target) if "by_qr" in str(path)}

    statuses_df = publish(invalid_qr_workbook).select("report", "status")
    assert_rows(statuses_df, [("qr", "unknown_product"), ("barcode", "published")])
    assert qr_files <= list_data_files(target)
    assert (
        read_published_rows("report_by_qr", "shop"),
        len(read_published_rows("report_by_barcode", "shop")),
    ) == (rows, 1)
    assert read_published_rows("labels_by_qr", "shop")[-1] == [
        "101",
        f"{day(25)}_TOTAL",
    ]
    rejected_df = read_table(spark, get_published_dir(spark, target), "refusals_by_qr")
    assert_rows(rejected_df.select("detail"), [("q1",), ("",)])


def test_repairs_are_logged_and_idempotent(spark, make_source, target):
    # Synthetic malformed values; the first operation type contains a Latin "p" and "o".
    lines = [
        line(" 17 ", " пpoДАЖА", "05.03.2024", "1 234,5\xa0₽", "1,200.50", "15%"),
        line("5", RETURN, "5.3.2024", "1.234,5", "1,5", "15%%"),
        line(None, None, "31.04.2024", None, "", " "),
    ]
    source = make_source(
        operations=lines, barcode_map=[(b,) for b in "017 017 05 005 0".split()]
    )
    repaired_df = repair_settlement_lines(spark, source, target)

    all_repaired_fields = "barcode,supplier_oper_name,rr_dt,retail,pay,spp"
    expected = [
        (1, "017", SALE, day(5), 1234.5, 1200.5, 15.0, all_repaired_fields),
        (2, "5", RETURN, None, None, 1.5, None, ""),
        (3, "", "", None, None, None, None, ""),
    ]
    assert_rows(repaired_df, expected)
    repair_log = read_table(spark, target, "repairs").collect()
    assert len(repair_log) == 6 and (1, "pay", "1,200.50", "1200.50") in repair_log
    assert_rows(
        read_table(spark, target, "unreadable").select("row_id", "column_name"),
        [(2, "rr_dt"), (2, "retail"), (2, "spp"), (3, "rr_dt"), (3, "spp")],
    )
    repaired_source = with_table_overrides(
        source, operations=f"{target}/operations.parquet"
    )
    assert_rows(
        repair_settlement_lines(spark, repaired_source),
        [(*row[:-1], "") for row in expected],
    )
