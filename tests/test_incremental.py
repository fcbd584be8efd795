"""Test that incremental loads lose no rows and scale with batch size rather than table size."""

import re

import pytest
from pyspark.sql import functions as F

from takerate import files
from takerate.jobs.daily_totals import (
    DailyTotals,
    report_from_daily_totals,
    update_daily_totals,
)
from takerate.jobs.history import store_daily_panel
from takerate.jobs.ingest import ingest_operations
from takerate.jobs.ledger import Ledger, merge_into_ledger
from takerate.jobs.sync import get_change_log, sync_sheet_export
from takerate.operators.lines import is_loaded_earlier
from takerate.plans.steps.parsing import agg_anchor_date
from takerate.sinks import layers
from takerate.sinks.deliveries import AmbiguousLinesError
from takerate.sinks.partitions import JournaledTable, PartitionedTable
from takerate.sources.tables import read_table
from takerate.streaming.alerts import RateAlerts
from takerate.streaming.cards import LatestCards
from takerate.streaming.lines import DeduplicatedLines
from takerate.streaming.metrics import PeriodSummary
from tests.building import PENALTY, day, line, make_timestamp, table
from tests.comparing import assert_rows
from tests.failing import stopping_at
from tests.plans import get_query_plan
from tests.stored import count_rows, list_data_files, write_export


@pytest.mark.parametrize("job", [ingest_operations, merge_into_ledger])
def test_export_row_position_is_not_used_as_unique_key(spark, tmp_path, target, job):
    first_export, second_export = (
        write_export(tmp_path / name, [line(name, rrd_id=name)], "rrd_id", "loaded_at")
        for name in ("B1", "B2")
    )
    job(spark, first_export, target)
    files_before = list_data_files(target)
    with pytest.raises(AmbiguousLinesError, match="all_new"):
        job(spark, second_export, target)
    assert list_data_files(target) == files_before

    job(spark, second_export, target, all_new=True)
    assert_rows(job(spark, second_export, target).select("barcode"), [("B1",), ("B2",)])


@pytest.mark.parametrize("job", [ingest_operations, merge_into_ledger])
def test_rejects_reused_row_id_with_different_values(spark, make_source, target, job):
    job(spark, make_source(operations=[line("B1")]), target)
    with pytest.raises(AmbiguousLinesError, match="row_id 1 "):
        job(spark, make_source(operations=[line("B0"), line("B1")]), target)


def test_sync_applies_changes_from_full_sheet_exports(spark, tmp_path, target):
    def sync(name, *lines):
        return sync_sheet_export(spark, write_export(tmp_path / name, lines), target)

    sync("first", line(on=1), line(on=2), line(on=2, pay="1"), line(on=3), line(on=""))
    unchanged_files = list_data_files(f"{target}/operations.parquet/day={day(1)}")
    sheet = [line(on=2), line(on=2), line(on=2), line(on="junk", pay=""), line(on=1)]
    with stopping_at(JournaledTable, "commit"):
        sync("stopped", *sheet[:2])
    assert read_table(spark, target).count() == 5

    expected = [
        (day(1), 0, 0, 1, 80.0),
        (day(2), 2, 1, 3, 240.0),
        (day(3), 0, 1, 0, 0.0),
    ]
    assert_rows(sync("second", *sheet), [*expected, (None, 1, 1, 1, 0.0)])
    assert unchanged_files <= list_data_files(target)
    log_df = (
        get_change_log(spark, target)
        .read()
        .filter("sync_no = 2")
        .select("day", "n_copies")
    )
    assert_rows(
        log_df, [(day(2), 2), (day(2), -1), (day(3), -1), (None, 1), (None, -1)]
    )

    all_files = list_data_files(target)
    assert sync("sorted", *reversed(sheet)).filter("n_added + n_removed > 0").isEmpty()
    assert list_data_files(target) == all_files

    with stopping_at(PartitionedTable, "replace"):
        sync("third", line(on=4))
    assert_rows(sync("third", line(on=4)).select("rr_dt", "n_stored"), [(day(4), 1)])


def test_totals_accept_late_and_appended_loads_and_reject_modified_loads(spark, target):
    load_times = [
        make_timestamp(1),
        make_timestamp(3),
        None,
        make_timestamp(2),
        make_timestamp(3),
        make_timestamp(3),
    ]
    operations_df = table(
        spark, "operations", [line(loaded_at=ts) for ts in load_times]
    )
    totals = DailyTotals(spark, target)

    def refresh(*row_ids):
        totals.refresh(operations_df.filter(F.col("row_id").isin(*row_ids)))
        return totals.read().first().n_lines

    assert refresh(1, 2, 3) == 3
    with stopping_at(JournaledTable, "commit"):
        refresh(1, 2, 3, 4)
    assert refresh(1, 2, 3, 4, 5) == 5
    with pytest.raises(AmbiguousLinesError, match="has changed"):
        refresh(5, 6)
    assert refresh(6) == refresh(1, 2, 3, 4, 5, 6) == 6


def test_report_from_totals_keeps_its_window_given_only_late_data(
    spark, make_source, target
):
    history_source = make_source(operations=[line(on=29), line(kind=PENALTY, on=30)])
    update_daily_totals(spark, history_source, target)
    late_lines = [line(on=10, loaded_at=make_timestamp(41))]
    source = make_source(
        operations=late_lines, barcode_map=[("B1", "Q1")], products=[("Q1",)]
    )
    report_df = report_from_daily_totals(spark, source, target)
    assert (report_df.columns[-1], report_df.first().commission_sum) == (
        f"{day(30)}_TOTAL",
        40.0,
    )


def test_anchor_date_comes_from_latest_non_empty_partition(spark, make_source, target):
    ingest_operations(
        spark, make_source(operations=[line(on=n) for n in (-50, 1, 2, 3)]), target
    )
    stored_df = read_table(spark, target)
    PartitionedTable(spark, f"{target}/operations.parquet", stored_df.schema).empty(
        day(3)
    )

    anchor_df = agg_anchor_date(spark, target)
    assert_rows(anchor_df, [(day(2),)])
    assert re.search(
        rf"PartitionFilters:.*rr_dt#\d+ >= {day(2)}", get_query_plan(anchor_df)
    )


def test_second_panel_overwrites_overlapping_days(spark, make_source, target):
    store_daily_panel(
        spark, make_source(operations=[line("B1", on=30)]), target, key="barcode"
    )
    source = make_source(operations=[line("B2", on=32)])
    stored_df = store_daily_panel(spark, source, target, key="barcode").select(
        "barcode", "rr_dt"
    )
    assert_rows(stored_df, [("B1" if n < 3 else "B2", day(n)) for n in range(1, 33)])


def test_daily_load_writes_only_new_lines_to_ledger(spark, large_source, target):
    operations_df = read_table(spark, large_source)
    ledger = Ledger(spark, target)
    is_history = is_loaded_earlier(operations_df, 12)
    ledger.merge(operations_df.filter(is_history))
    files_before = list_data_files(target)
    ledger.merge(operations_df.filter(~is_history))

    assert files_before < list_data_files(target)
    assert (
        count_rows(list_data_files(target) - files_before)
        == operations_df.filter(~is_history).count()
    )


@pytest.mark.parametrize(
    "kind", [LatestCards, RateAlerts, DeduplicatedLines, PeriodSummary]
)
def test_small_batch_does_not_rewrite_unaffected_stream_state(spark, target, kind):
    lookup_dfs = [table(spark, "barcode_map", [])] if kind is PeriodSummary else []
    stream = kind(spark, target, *lookup_dfs)

    def apply_batch(batch_id, ids):
        lines = [line(f"B{n}", on=n % 30, rrd_id=f"{batch_id}-{n}") for n in ids]
        rows = (
            [(str(n), make_timestamp(batch_id)) for n in ids]
            if kind is LatestCards
            else lines
        )
        stream.apply(
            stream.prepare(table(spark, kind.arrival_table, rows, 1000 * batch_id)),
            batch_id,
        )

    apply_batch(0, range(600))
    files_before = list_data_files(target)
    apply_batch(1, [7, 37])
    assert count_rows(list_data_files(target) - files_before) <= (
        2 * 20 + 2 if kind is PeriodSummary else 2
    )


def test_layers_are_compacted_and_interrupted_compaction_has_no_effect(
    spark, target, monkeypatch
):
    monkeypatch.setattr(layers, "FAN_IN", 3)
    layered_table = layers.LayeredTable(spark, target, "id bigint", ["id"])
    for batch_id in range(11):
        if batch_id in (3, 8):
            with stopping_at(files, "touch"):
                layered_table.append(batch_id, spark.range(100, 102))
        for _ in range(2):
            layered_table.append(
                batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        assert_rows(layered_table.read(), [(n,) for n in range(batch_id + 1)])
    assert (
        len({path.rpartition("/")[0] for path in layered_table.read().inputFiles()})
        == 3
    )
