from pathlib import Path

import pytest
from pyspark.sql import functions as F

from takerate.jobs.workbooks import (
    load_named_sheet,
    load_product_sheets,
    summary_per_workbook,
)
from takerate.sources.csv_sheets import read_sheet
from takerate.sources.tables import MissingColumnsError, read_table, require_columns
from tests.building import SALE, day, make_timestamp, table
from tests.comparing import assert_rows, collect_rows


def write_files(directory: Path, **contents: str) -> None:
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())


def test_spreadsheet_export_loads_as_text_in_source_order(spark, tmp_path):
    content = '﻿nmID,createdAt,a.b\r\n007,,"x, ""y"""\r\n,,\r\n#1, null \r\n'
    (tmp_path / "cards.csv").write_bytes(content.encode())
    cards_df = read_table(spark, str(tmp_path), "cards")

    assert cards_df.columns == ["nmid", "created_at", "a.b", "row_id"]
    assert collect_rows(cards_df) == [
        ("007", "", 'x, "y"', 1),
        ("", "", "", 2),
        ("#1", " null ", "", 3),
    ]


def test_sheet_with_blank_and_duplicate_headers_loads(spark, tmp_path):
    (tmp_path / "products.csv").write_text("qr,note,,note\nQ1,a,b,c\nQ2\n")
    assert_rows(
        read_table(spark, str(tmp_path), "products").select("qr"), [("Q1",), ("Q2",)]
    )
    assert read_sheet(spark, str(tmp_path / "products.csv")).first() == (
        "Q1",
        "a",
        "b",
        "c",
    )


def test_row_ids_follow_file_name_order_across_files(spark, tmp_path):
    longer_csv = "qr\n" + "".join(f"Q{n}\n" for n in range(3, 40))
    write_files(tmp_path / "products.csv", a="qr\nQ1\nQ2\n", b=longer_csv)
    assert_rows(
        read_table(spark, str(tmp_path), "products"),
        [(f"Q{n}", n) for n in range(1, 40)],
    )


def test_large_file_without_multiline_cells_is_split_and_preserves_order(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.files.maxPartitionBytes": "3k"})
    csv_path = tmp_path / "products.csv"
    csv_path.write_text(
        "qr,product\n" + "".join(f'Q{n},"a, ""b"""\n' for n in range(1, 2001))
    )

    sheet_df = read_sheet(spark, str(csv_path))
    assert sheet_df.select(F.spark_partition_id()).distinct().count() > 8
    products_df = read_table(spark, str(tmp_path), "products")
    assert_rows(products_df, [(f"Q{n}", 'a, "b"', n) for n in range(1, 2001)])


def test_large_file_with_multiline_cell_is_not_split(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.files.maxPartitionBytes": "3k"})
    (tmp_path / "products.csv").write_text(
        "qr,product\n" + "Q1,a\n" * 2000 + 'Q2,"b\nc"\n'
    )
    products_df = read_table(spark, str(tmp_path), "products")
    assert_rows(products_df.filter("row_id > 2000"), [("Q2", "b\nc", 2001)])


def test_duplicate_key_column_resolves_to_leftmost(spark, tmp_path):
    (tmp_path / "barcode_map.csv").write_text("barcode,qr,qr,a3\nB1,Q1,Q2,x\n")
    barcode_map_df = read_table(spark, str(tmp_path), "barcode_map")
    assert_rows(barcode_map_df.select("barcode", "qr", "a3"), [("B1", "Q1", "x")])


def test_empty_rows_and_repeated_header_rows_load_and_sort_last(spark, tmp_path):
    header = "row_id,barcode,loaded_at\n"
    (tmp_path / "operations.csv").write_text(
        f"{header},,\n{header}7,B1,2024-03-01T03:00:00Z\n"
    )
    first_row, *other_rows = collect_rows(
        read_table(spark, str(tmp_path)).orderBy("row_id")
    )
    assert first_row == (7, "B1", make_timestamp(1))
    assert {row[1:] for row in other_rows} == {("", None), ("barcode", None)}


def test_files_with_mismatched_headers_raise(spark, tmp_path):
    write_files(tmp_path / "sheet", a="barcode,qr\n1,Q1\n", b="qr,barcode\nQ2,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sheet(spark, str(tmp_path / "sheet")).collect()


@pytest.mark.parametrize("contents", [{}, {"a": ""}])
def test_empty_source_loads_as_an_empty_table(spark, tmp_path, contents):
    write_files(tmp_path / "cards.csv", **contents)
    sheet_df = read_sheet(spark, str(tmp_path / "cards.csv"))
    assert (sheet_df.columns, sheet_df.count()) == ([], 0)
    assert read_table(spark, str(tmp_path), "cards").isEmpty()


def test_reads_tables_from_spark_catalog(spark):
    spark.sql("CREATE DATABASE shop")
    table(spark, "barcode_map", [("B1", "Q1", "5")]).write.saveAsTable(
        "shop.barcode_map"
    )
    assert_rows(
        read_table(spark, "catalog:shop", "barcode_map"), [(1, "B1", "Q1", "5")]
    )


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="operations.parquet"):
        read_table(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="products lacks the columns qr, se"):
        require_columns(spark.range(1), "products", ["qr", "id", "se"])


LINE_HEADER = [
    "barcode",
    "supplier_oper_name",
    "rr_dt",
    "retail_amount",
    "ppvz_for_pay",
]
WORKBOOKS = [
    ("good", "operations", [*LINE_HEADER, "ppvz_spp_prc"]),
    ("good", "operations", ["B1", SALE, str(day(5)), "100", "80"]),
    ("good", "match", ["qr", "barcode", "qr"]),
    ("good", "match", ["Q1", "B1", "ignored"]),
    ("good", "products", ["create_date", "qr"]),
    ("good", "products", ["05.01.2024", "Q1"]),
    ("short", "operations", LINE_HEADER),
    ("short", "operations", ["B1", SALE, str(day(90)), "100", "80"]),
    ("short", "match", ["barcode", "QR"]),
    ("short", "products", ["product"]),
    ("notes only", "notes", []),
]


def test_tab_name_and_columns_are_configurable(spark, make_source, target):
    source = make_source(sheet_rows=WORKBOOKS)
    load_named_sheet(spark, source, target, tab_name="match", columns=["barcode", "qr"])

    assert_rows(read_table(spark, target, "loaded"), [(4, "good", "B1", "Q1")])
    assert_rows(read_table(spark, target, "refused"), [("short", "match", "qr")])


def test_product_tabs_require_only_the_key_column(spark, make_source, target):
    load_product_sheets(spark, make_source(sheet_rows=WORKBOOKS), target)

    expected = ("good", "Q1", "05.01.2024", None, None, None, None, day(-55), 1)
    assert_rows(read_table(spark, target, "catalog"), [expected])
    assert_rows(read_table(spark, target, "refused"), [("short", "products", "qr")])


def test_invalid_workbooks_are_skipped_and_reported(spark, make_source, target):
    summaries_df = summary_per_workbook(
        spark, make_source(sheet_rows=WORKBOOKS), target
    )

    assert_rows(summaries_df, [("good", "Q1", day(5), 20.0, 20.0, 0.0, 0.0)])
    assert_rows(
        read_table(spark, target, "skipped"),
        [
            ("short", "tab operations lacks ppvz_spp_prc; tab match lacks qr"),
            ("notes only", "no tab operations; no tab match"),
        ],
    )
