"""Tests for syncing full sheet exports that are too large for a single task."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

from takerate.jobs import sync
from takerate.operators import slices
from takerate.sinks.csv_sheets import write_sheet
from takerate.sources.tables import read_table
from tests.building import make_df, line
from tests.comparing import assert_rows
from tests.stored import list_data_files, write_export


def random_lines(n_lines: int) -> list[dict]:
    """Generate synthetic settlement lines spanning five days."""
    randrange = random.Random(n_lines).randrange
    barcodes = [f"2000{randrange(10**9):09}" for _ in range(200)]
    return [
        line(barcodes[randrange(200)], on=randrange(1, 6), pay=str(randrange(500)))
        for _ in range(n_lines)
    ]


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_sync_shuffles_less_than_a_quarter_of_the_export_size(spark, tmp_path, target):
    source = write_export(tmp_path / "export", random_lines(50_000))
    existing_files = list_shuffle_files(spark)
    sync.sync_sheet_export(spark, source, target)

    shuffle_bytes = sum(
        path.stat().st_size for path in list_shuffle_files(spark) - existing_files
    )
    assert shuffle_bytes < Path(source, "operations.csv").stat().st_size / 4


def test_duplicate_counts_are_exact_when_days_span_slices(
    spark, monkeypatch, tmp_path, target
):
    for module in (slices, sync):
        monkeypatch.setattr(module, "SLICE_BYTES", 60_000)
    first_export = [
        *random_lines(3_000),
        *[line()] * 2_000,
        *[line(on="")] * 3,
        line(on="0224-03-01"),
    ]
    second_export = [
        *random_lines(500),
        *first_export[700:4_500],
        line(on=""),
        line(on="1582-10-10"),
    ]
    for name, lines in (("first", first_export), ("second", second_export)):
        daily_summary_df = sync.sync_sheet_export(
            spark, write_export(tmp_path / name, lines), target
        )

    columns = ["barcode", "rr_dt", "ppvz_for_pay"]
    before, after = (
        [tuple(map(row.get, columns)) for row in lines]
        for lines in (first_export, second_export)
    )
    count_deltas = Counter(after)
    count_deltas.subtract(before)
    changes_df = (
        sync.get_change_log(spark, target)
        .read()
        .filter("sync_no = 2")
        .select(*columns, "n_copies")
    )
    assert_rows(
        changes_df,
        [(*values, n_copies) for values, n_copies in count_deltas.items() if n_copies],
    )
    stored_df = read_table(spark, target).orderBy("row_id").select(*columns)
    assert stored_df.collect() == after
    mistyped_years_df = daily_summary_df.filter("year(rr_dt) < 2000").select(
        "rr_dt", "n_stored"
    )
    assert_rows(mistyped_years_df, [(date(224, 3, 1), 0), (date(1582, 10, 10), 1)])


def test_compressed_sheet_round_trip_preserves_text(spark, target):
    rows = [('a, "b"\nc', ""), (" я ", "007")]
    sheet_df = make_df(spark, "a string, b string", rows)
    path = write_sheet(sheet_df, target, "notes", compression="gzip")
    assert {file.suffix for file in list_data_files(path)} == {".gz"}
    assert_rows(read_table(spark, target, "notes"), [(*rows[0], 1), (*rows[1], 2)])
