"""Test rerun, restart and failure handling in the batch jobs."""

import csv
import itertools
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from takerate.jobs.daily_totals import report_from_daily_totals, update_daily_totals
from takerate.jobs.export import (
    cards_csv_round_trip,
    export_labelled_reports,
    store_product_report,
)
from takerate.jobs.history import backfill_period_summaries, record_daily_rates
from takerate.jobs.ingest import ingest_operations
from takerate.jobs.ledger import Ledger, merge_into_ledger
from takerate.jobs.nightly import get_published_report, run_nightly
from takerate.operators.layout import IMAGE_FORMULA
from takerate.plans.reports import period_summary_by_barcode, report_by_qr
from takerate.sinks import layers
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.exports import ReportExport
from takerate.sources.tables import (
    LINE_COLUMNS,
    REPORT_REQUIRED_COLUMNS,
    MissingColumnsError,
    read_table,
)
from tests.building import LOGISTICS, PENALTY, SALE, day, line, make_timestamp, table
from tests.comparing import assert_rows, collect_rows
from tests.failing import stopping_at
from tests.plans import get_query_plan
from tests.stored import read_csv_rows, list_data_files

SPECIAL_CHARS_NAME = 'Mug, "large"\nblue'
SHOP_TABLES = {
    "operations": [
        line("B2"),
        line("B1"),
        line("B3"),
        line("B4"),
        line("B1", PENALTY, on=2),
    ],
    "barcode_map": [("B1", "Q2"), ("B1", "Q2"), ("B2", "Q10"), ("B3", "unknown")],
    "products": [("Q2", "", "", "", SPECIAL_CHARS_NAME), ("Q10",)],
    "cards": [],
}


def test_nightly_job_runs_from_raw_spreadsheet_exports(spark, tmp_path, target):
    exports = {
        "operations": [
            LINE_COLUMNS,
            ("B1", "N1", "first", "Mugs", SALE, day(1), "100", "80,5", "5"),
            ("B1", "N1", "second", "Mugs", SALE, day(1), "100", "80", "5"),
        ],
        "barcode_map": [("barcode", "qr", "costPrice"), ("B1", "Q1", "")],
        "products": [
            REPORT_REQUIRED_COLUMNS["products"],
            ("Q1", "", "", "", SPECIAL_CHARS_NAME, ""),
        ],
        "cards": [
            ("nmID", "createdAt", "updatedAt", "photos"),
            ("N1", "", "", '[{"big":"b"}]'),
        ],
    }
    for name, rows in exports.items():
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as csv_file:
            csv.writer(csv_file).writerows(rows)

    run_nightly(spark, str(tmp_path), target, strict=True, line_breaks=False)
    report_df = get_published_report(spark, target, "barcode").read()
    actual_df = report_df.select("product", "sa_name", "photo_link", "commission_sum")
    assert_rows(actual_df, [(SPECIAL_CHARS_NAME, "first", "b", 39.5)])


def test_strict_nightly_job_publishes_nothing_until_catalog_is_fixed(
    spark, make_source, target
):
    with pytest.raises(Exception, match="qr 'unknown' is not in products"):
        run_nightly(spark, make_source(**SHOP_TABLES), target, run_no=1, strict=True)
    assert not any(
        get_published_report(spark, target, key).has(0) for key in ("qr", "barcode")
    )

    fixed_source = make_source(
        **SHOP_TABLES | {"products": [*SHOP_TABLES["products"], ("unknown",)]}
    )
    run_nightly(spark, fixed_source, target, run_no=2, strict=True)
    assert get_published_report(spark, target, "qr").read().count() == 3


def test_missing_column_fails_jobs_before_any_write(spark, tmp_path, target):
    export_dir = str(tmp_path / "exports")
    for name, rows in SHOP_TABLES.items():
        write_sheet(table(spark, name, rows).drop("photos"), export_dir, name)
    with pytest.raises(MissingColumnsError, match="cards lacks the columns photos"):
        run_nightly(spark, export_dir, target)

    write_sheet(
        table(spark, "operations", [line()]).drop("ppvz_for_pay"),
        export_dir,
        "operations",
    )
    for job in (ingest_operations, merge_into_ledger):
        with pytest.raises(MissingColumnsError, match="ppvz_for_pay"):
            job(spark, export_dir, target)
    assert not Path(target).exists()


def test_jobs_do_not_overwrite_source_tables(spark, make_source):
    source = make_source(**SHOP_TABLES)
    user_export = Path(source, "cards.csv")
    user_export.write_text("nmID\n1\n")

    for job in (ingest_operations, cards_csv_round_trip):
        with pytest.raises(FileExistsError, match="not written by takerate"):
            job(spark, source, source)
    assert user_export.read_text() == "nmID\n1\n"


def test_export_is_sorted_labelled_and_readable_by_other_tools(
    spark, make_source, target
):
    labels_df = export_labelled_reports(spark, make_source(**SHOP_TABLES), target)
    header, *rows = read_csv_rows(ReportExport(spark, target).path("qr"))

    assert header == [
        label for report, _, label in sorted(collect_rows(labels_df)) if report == "qr"
    ]
    assert [(row[0], row[4], row[6], row[7]) for row in rows] == [
        ("Q10", "", IMAGE_FORMULA, "20.0"),
        ("Q2", SPECIAL_CHARS_NAME, IMAGE_FORMULA, "40.0"),
    ]
    barcodes = [
        row[10] for row in read_csv_rows(ReportExport(spark, target).path("barcode"))
    ]
    assert barcodes == ["#Баркод", "B1", "B2", "B3", "B4"]

    smaller_source = make_source(**SHOP_TABLES | {"operations": [line("B2")]})
    export_labelled_reports(spark, smaller_source, target, header=False)
    assert [
        row[0] for row in read_csv_rows(ReportExport(spark, target).path("qr"))
    ] == ["Q10"]


def test_empty_export_still_has_headers(spark, make_source, target):
    labels_df = export_labelled_reports(spark, make_source(), target)
    assert_rows(labels_df.groupBy("report").count(), [("qr", 11), ("barcode", 20)])


def test_file_names_follow_key_order_when_a_report_spans_files(
    spark, spark_settings, messy_source, target
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored_df = store_product_report(spark, messy_source, target)
    export_labelled_reports(spark, messy_source, target, header=False)
    assert_rows(stored_df, report_by_qr(spark, messy_source))

    part_files = sorted(list_data_files(f"{target}/report_by_qr.parquet"))
    keys = [qr for path in part_files for qr in pq.read_table(path)["qr"].to_pylist()]
    assert len(part_files) > 1 and keys == sorted(keys)
    assert [row[0] for row in collect_rows(stored_df)] == keys
    assert [
        row[0] for row in read_csv_rows(ReportExport(spark, target).path("qr"))
    ] == keys


def test_rate_history_overwrites_only_days_present_in_run(spark, make_source, target):
    def run(run_no, *lines):
        history_df = record_daily_rates(
            spark, make_source(operations=lines), target, run_no=run_no
        )
        return collect_rows(history_df.select("barcode", "rr_dt", "run_no"))

    assert run(0) == []
    run(1, line("B1", on=1), line("B1", on=2), line("B1", on=3))
    second_batch = [line("B2", on=2), line("B2", LOGISTICS, on=3), line("B2", on=4)]
    expected = [
        ("B1", day(1), 1),
        ("B2", day(2), 2),
        ("B1", day(3), 1),
        ("B2", day(4), 2),
    ]
    assert_rows(run(2, *second_batch), expected)
    assert_rows(run(2, *second_batch), expected)

    files_before = list_data_files(target)
    assert_rows(run(3), expected)
    assert list_data_files(target) == files_before


def test_backfill_overwrites_only_requested_anchor_dates(spark, make_source, target):
    def backfill(lines, **anchor_range):
        source = make_source(operations=lines, barcode_map=[("B1", "Q1")])
        stored_df = backfill_period_summaries(
            spark, source, target, days=2, **anchor_range
        )
        return {row.anchor_day.day: row.commission_sum for row in stored_df.collect()}

    assert backfill([line(on=1), line(on=2), line(on=4)]) == {
        1: 20,
        2: 40,
        3: 20,
        4: 20,
    }
    corrected = [line(on=1, pay="99"), line(on=4, pay="0")]
    assert backfill(corrected, first_anchor=day(2), last_anchor=day(3)) == {
        1: 20,
        2: 1,
        4: 20,
    }


def test_ingest_appends_only_new_lines_and_feeds_reports(spark, make_source, target):
    first_batch = [
        line(on=-50),
        line(on=1),
        line(on="", pay="1,5"),
        line(on="31.02.2024"),
    ]
    ingest_operations(spark, make_source(operations=first_batch), target)
    source = make_source(operations=[*first_batch, line(on=1, pay="70"), line(on=None)])
    stored_df = ingest_operations(spark, source, target)

    statuses = ["stored", "stored", "undated", "malformed_date", "stored", "undated"]
    assert_rows(stored_df.select("row_id", "status"), list(enumerate(statuses, 1)))
    quarantine_df = read_table(spark, target, "quarantine").select(
        "row_id", "rr_dt", "ppvz_for_pay"
    )
    assert_rows(
        quarantine_df, [(3, "", "1,5"), (4, "31.02.2024", "80"), (6, None, "80")]
    )

    table(spark, "barcode_map", []).write.parquet(f"{target}/barcode_map.parquet")
    summary_df = period_summary_by_barcode(spark, target)
    assert_rows(summary_df, [("B1", 50.0, 25.0, 5.0, 30.0)])
    assert re.search(
        rf"PartitionFilters:.*rr_dt#\d+ >= {day(-28)}", get_query_plan(summary_df)
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1)])
def test_ledger_keeps_latest_version_in_any_batch_order(
    spark, target, order, monkeypatch
):
    monkeypatch.setattr(layers, "FAN_IN", 2)
    batches = [
        [line(rrd_id="a", on=1), line(rrd_id="b", on=""), line(rrd_id="", on=2)],
        [line(rrd_id="a", on=2), line(rrd_id="b", on=2), line(rrd_id=None, on=2)],
        [line(rrd_id="a", on=3, pay="n/a")],
    ]
    for n in order:
        Ledger(spark, target).merge(
            table(spark, "operations", batches[n], first_row_id=10 * n)
        )

    stored_df = (
        Ledger(spark, target)
        .read()
        .select("row_id", "rrd_id", "rr_dt", "pay", "n_versions")
    )
    assert_rows(
        stored_df,
        [
            (2, "", day(2), 80.0, 1),
            (11, "b", day(2), 80.0, 2),
            (12, "", day(2), 80.0, 1),
            (20, "a", day(3), None, 3),
        ],
    )


def test_ledger_deduplicates_overlapping_and_interrupted_batches(spark, target):
    lines = [line(rrd_id=rrd_id) for rrd_id in ("a", "a", "", "a", "b")]
    ledger = Ledger(spark, target)
    ledger.merge(table(spark, "operations", lines[:3]))
    with stopping_at(layers.files, "touch"):
        ledger.merge(table(spark, "operations", lines[:4]))
    ledger.merge(table(spark, "operations", lines))

    stored_df = ledger.read().select("row_id", "rrd_id", "n_versions")
    assert_rows(stored_df, [(3, "", 1), (4, "a", 3), (5, "b", 1)])


def test_totals_process_only_new_loads_and_rewrite_only_affected_days(
    spark, make_source, target
):
    first_batch = [
        line(on=1, loaded_at=make_timestamp(3)),
        line(on=2, loaded_at=make_timestamp(3)),
    ]
    update_daily_totals(spark, make_source(operations=first_batch), target)
    unchanged_files = list_data_files(f"{target}/rr_dt={day(2)}")

    late_line = line(on=1, pay="50", loaded_at=make_timestamp(9))
    source = make_source(**SHOP_TABLES | {"operations": [*first_batch, late_line]})
    for _ in range(2):
        totals_df = update_daily_totals(spark, source, target).select(
            "rr_dt", "n_lines", "rate_sum"
        )
        assert_rows(totals_df, [(day(1), 2, 70.0), (day(2), 1, 20.0)])
    assert list_data_files(f"{target}/rr_dt={day(2)}") == unchanged_files

    report_df = report_from_daily_totals(spark, source, target, days=7, anchor=day(1))
    assert_rows(
        report_df.select("qr", "commission_sum", "rk_avg"), [("Q2", 140.0, 35.0)]
    )


def test_report_from_totals_matches_report_from_lines(spark, messy_source):
    assert_rows(
        report_from_daily_totals(spark, messy_source), report_by_qr(spark, messy_source)
    )
