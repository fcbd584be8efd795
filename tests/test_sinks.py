import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from takerate import files
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.partitions import JournaledTable, PartitionedTable
from takerate.sources.csv_sheets import read_sheet
from tests.building import day, make_df
from tests.comparing import assert_rows
from tests.failing import stopping_at
from tests.messy import EDGE_CASE_TEXTS

COUNTS_SCHEMA = "key string, rr_dt date, n bigint"


def test_arbitrary_text_is_preserved_across_two_csv_round_trips(spark, target):
    # Generate synthetic strings from characters that CSV treats specially.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "null",
        "﻿",
        "\x00",
        "я",
    ]
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=n % 6)) for n in range(4000)
    ]
    rows = [
        (text, rng.choice(texts), rng.choice(texts))
        for text in [*texts, "long" * 10**5]
    ]
    rows += [(None, None, None), ("a", "b", "c")]

    sheet_df = make_df(spark, "a string, b string, c string", rows)
    for name in ("first", "second"):
        sheet_df = read_sheet(spark, write_sheet(sheet_df, target, name))
        assert_rows(sheet_df, [tuple(cell or "" for cell in row) for row in rows])


def test_write_sheet_overwrites_unless_empty_write_is_skipped(spark, target):
    write_sheet(spark.range(50), target, "numbers")
    path = write_sheet(spark.range(1), target, "numbers")
    write_sheet(spark.range(0), target, "numbers", header=False, skip_empty=True)
    assert_rows(read_sheet(spark, path), [("0",)])

    header_only_df = read_sheet(spark, write_sheet(spark.range(0), target, "numbers"))
    assert (header_only_df.columns, header_only_df.count()) == (["id"], 0)


def merge_counts(table: JournaledTable, batch_id: int, *rows: tuple) -> None:
    def sum_counts(df):
        return df.groupBy("key", "rr_dt").agg(F.sum("n").alias("n"))

    table.merge(batch_id, make_df(table.spark, COUNTS_SCHEMA, rows), sum_counts)


@pytest.mark.parametrize(
    "stop",
    [(files, "touch", 1), (PartitionedTable, "replace", 1), (files, "touch", 2)],
    ids=["before the journal is complete", "before the copy", "after the copy"],
)
def test_retried_merge_applies_batch_exactly_once(spark, target, stop):
    table = JournaledTable(spark, target, COUNTS_SCHEMA)
    merge_counts(table, 0, ("a", day(1), 1), ("a", day(2), 1), ("a", None, 1))
    second_batch = [("a", day(2), 10), ("a", None, 10)]

    with stopping_at(*stop):
        merge_counts(table, 1, *second_batch)
    merge_counts(table, 1, *second_batch)
    assert_rows(table.read(), [("a", day(1), 1), ("a", day(2), 11), ("a", None, 11)])


def test_merge_handles_dates_with_mistyped_years(spark, target):
    table = JournaledTable(spark, target, COUNTS_SCHEMA)
    dates = [date(224, 3, 1), date(1582, 10, 10)]
    for batch_id in range(2):
        merge_counts(table, batch_id, *(("a", rr_dt, 1) for rr_dt in dates))
    assert_rows(table.read(), [("a", rr_dt, 2) for rr_dt in dates])


def test_partition_lost_during_the_copy_is_restored_from_the_journal(spark, target):
    table = JournaledTable(spark, target, COUNTS_SCHEMA)
    merge_counts(table, 0, ("a", day(1), 1))
    with stopping_at(PartitionedTable, "replace"):
        merge_counts(table, 1, ("a", day(1), 10))
    PartitionedTable(spark, target, COUNTS_SCHEMA).empty(day(1))

    merge_counts(table, 2, ("a", day(2), 100))
    stored_df = spark.read.parquet(target).select("key", "rr_dt", "n")
    assert_rows(stored_df, [("a", day(1), 11), ("a", day(2), 100)])


def test_append_ignores_uncommitted_output_of_a_killed_job(spark, target):
    df = make_df(spark, COUNTS_SCHEMA, [("a", day(1), 1)])
    orphaned_task_dir = f"{target}/_temporary/0/task_202403010000_0001_m_000000"
    df.write.partitionBy("rr_dt").parquet(orphaned_task_dir)

    table = PartitionedTable(spark, target, COUNTS_SCHEMA)
    assert table.read().isEmpty()
    table.append(df)
    assert_rows(table.read(), df)


def test_large_partition_is_written_by_several_tasks(spark, spark_settings, target):
    spark_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(80_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")).alias("key"),
        F.lit(day(1)).alias("rr_dt"),
        F.col("id").alias("n"),
    )
    PartitionedTable(spark, target, COUNTS_SCHEMA).replace(df)
    assert len(list(Path(target).glob("rr_dt=*/*.parquet"))) >= 4
