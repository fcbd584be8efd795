"""Streaming tests that restart each stream between input files and replay one micro-batch."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from takerate.sinks.layers import LayeredTable
from takerate.sources.tables import read_table_stream
from takerate.streaming.alerts import RateAlerts, UnmappedAlerts
from takerate.streaming.cards import LatestCards
from takerate.streaming.lines import DeduplicatedLines, LateLines, PreparedLines
from takerate.streaming.metrics import (
    WeeklyCategoryCommission,
    DailyMetrics,
    PeriodSummary,
)
from tests.building import (
    LOGISTICS,
    PENALTY,
    RETURN,
    make_source_table,
    day,
    line,
    make_timestamp,
    table,
)
from tests.comparing import assert_rows
from tests.failing import stopping_at


class LandingZone:
    """Input directory for a file stream. Row ids in the n-th file start at 100 * n."""

    def __init__(self, spark, directory):
        self.spark = spark
        self.folder = directory
        self.first_row_ids = itertools.count(100, 100)

    def put(self, stream, *rows):
        first_row_id = next(self.first_row_ids)
        staging_path = self.folder / f"_{first_row_id}.parquet"
        pq.write_table(
            make_source_table(stream.arrival_table, rows, first_row_id), staging_path
        )
        staging_path.rename(self.folder / f"{first_row_id}.parquet")

    def deliver(self, stream, *rows):
        self.put(stream, *rows)
        self.resume(stream)

    def resume(self, stream):
        stream.catch_up(
            read_table_stream(self.spark, str(self.folder), stream.arrival_table)
        )

    def deliver_twice_over(self, stream, *rows):
        """Fail after the batch is written but before Spark commits it, then restart to replay it."""
        original_apply = stream.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise OSError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(stream, "apply", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                self.deliver(stream, *rows)
        self.resume(stream)


@pytest.fixture
def landing(spark, tmp_path_factory):
    return LandingZone(spark, tmp_path_factory.mktemp("landing"))


@pytest.fixture
def barcode_map(spark):
    return table(spark, "barcode_map", [("B1", "Q1"), ("B1", "Q1"), ("B2", None)])


def test_prepared_lines(spark, landing, target, barcode_map):
    stream = PreparedLines(spark, target, barcode_map)
    landing.deliver(
        stream, line("B1"), line(on="junk"), line(on=""), line(kind=PENALTY)
    )
    landing.deliver_twice_over(stream, line("B9", RETURN), line(on="01.03.2024"))

    assert_rows(
        stream.read().select("row_id", "map_row_id", "qr", "rr_dt", "contribution"),
        [
            (100, 1, "Q1", day(1), 20.0),
            (100, 2, "Q1", day(1), 20.0),
            (200, None, None, day(1), -20.0),
        ],
    )
    quarantined_df = stream.quarantine.read().select("row_id", "rr_dt")
    assert_rows(quarantined_df, [(101, "junk"), (201, "01.03.2024")])


def test_drops_duplicates_and_keeps_corrections(spark, landing, target):
    stream = DeduplicatedLines(spark, target)
    malformed_line = line(rrd_id="b", on="", pay="n/a")
    landing.deliver(
        stream, line(rrd_id="a"), line("B2", rrd_id="a"), malformed_line, line(), line()
    )
    landing.deliver_twice_over(
        stream,
        line(rrd_id="a", on=f"{day(1)}T10:00", pay="80,0"),
        line(rrd_id="a", pay="81"),
        line(rrd_id="b", on="junk", pay=""),
        line(),
    )
    assert_rows(
        stream.read().select("row_id"), [(n,) for n in (100, 102, 103, 104, 201, 203)]
    )


def test_late_lines_use_the_anchor_date_as_of_their_load(spark, landing, target):
    def make_loaded_line(load_day, event_day, **fields):
        return line(on=event_day, loaded_at=make_timestamp(load_day), **fields)

    stream = LateLines(spark, target)
    landing.deliver(
        stream,
        make_loaded_line(1, 1),
        make_loaded_line(2, 1),
        make_loaded_line(2, 2),
        make_loaded_line(2, 31, kind=PENALTY),
    )
    landing.deliver_twice_over(
        stream,
        make_loaded_line(3, 1),
        make_loaded_line(3, 2),
        make_loaded_line(4, 2),
        make_loaded_line(4, 40),
    )

    late_df = stream.read().select("row_id", "anchor_day")
    assert_rows(late_df, [(101, day(31)), (200, day(31)), (202, day(40))])


def test_daily_metrics_include_late_lines(spark, landing, target, barcode_map):
    stream = DailyMetrics(spark, target, barcode_map)
    landing.deliver(stream, line("B1"), line("B2", on=99, spp=""), line("B9"))
    landing.deliver_twice_over(
        stream, line("B1", RETURN, pay="60"), line("B1", LOGISTICS)
    )

    assert_rows(
        stream.read(),
        [("Q1", day(1), 4, 30.0, 5.0, 35.0), ("", day(99), 1, 20.0, 0.0, 0.0)],
    )


def test_period_summary_advances_window_and_evicts_expired_days(
    spark, landing, target, barcode_map
):
    stream = PeriodSummary(spark, target, barcode_map)

    def read_summary():
        return stream.read().select("barcode", "anchor_day", "commission_sum")

    landing.deliver(stream, line("B1", on=2), line("B9", on=1))
    assert_rows(read_summary(), [("B1", day(2), 40.0), ("B9", day(2), 20.0)])

    with stopping_at(LayeredTable, "append"):
        landing.deliver(stream, line(kind=PENALTY, on=31), line("B1", on=3))
    landing.resume(stream)
    landing.deliver_twice_over(stream, line("B1", on=2), line("B9", on=1))
    assert_rows(read_summary(), [("B1", day(31), 120.0)])
    assert_rows(stream.state.read().select("rr_dt"), [(day(2),), (day(3),), (day(31),)])


def test_weekly_category_commission_emits_only_changed_windows(spark, landing, target):
    stream = WeeklyCategoryCommission(spark, target)
    landing.deliver(stream, line(on=7))
    landing.deliver_twice_over(stream, line(kind=LOGISTICS, on=13, pay="5"))

    assert_rows(
        stream.read(),
        [
            *(("", day(n), 1, 20.0, 20.0) for n in range(1, 7)),
            ("", day(7), 2, 15.0, 20.0),
            *(("", day(n), 1, -5.0, 0.0) for n in range(8, 14)),
        ],
    )
    assert_rows(stream.changes.read().groupBy("batch_id").count(), [(0, 7), (1, 7)])


def test_unmapped_barcode_alerts_once_in_the_batch_of_its_first_line(
    spark, landing, target, barcode_map
):
    stream = UnmappedAlerts(spark, target, barcode_map)
    landing.deliver(
        stream, line("B2"), line(""), line("B8", PENALTY), line("B9", on=""), line("B9")
    )
    landing.deliver_twice_over(stream, line("B9"), line("B8"))

    alerts_df = stream.alerts.read().select("barcode", "row_id", "batch_id")
    assert_rows(alerts_df, [("B9", 103, 0), ("B8", 201, 1)])


def test_running_stream_processes_each_new_file(spark, landing, target, barcode_map):
    stream = UnmappedAlerts(spark, target, barcode_map)
    query = stream.start(
        read_table_stream(spark, str(landing.folder)), every="200 milliseconds"
    )
    try:
        for barcode in ("B8", "B9"):
            landing.put(stream, line(barcode))
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.read().select("barcode"), [("B8",), ("B9",)])


def test_rate_alerts_keep_only_the_latest_sales_in_state(spark, landing, target):
    def make_sales(*rates, barcode="B1"):
        return [line(barcode, pay=str(100 - rate)) for rate in rates]

    stream = RateAlerts(spark, target, memory=3, min_sales=2)
    landing.deliver(
        stream, *make_sales(90, 10, 10, 10), *make_sales(0, 50, barcode="B2")
    )
    with stopping_at(LayeredTable, "append"):
        landing.deliver(stream, *make_sales(40, 30), line(retail="0"))
    landing.resume(stream)
    landing.deliver_twice_over(stream, *make_sales(36, barcode="B2"))

    assert_rows(stream.read(), [(200, "B1", 40.0, 10.0), (300, "B2", 36.0, 25.0)])
    rates_by_barcode = dict(stream.recent_rates().collect())
    assert rates_by_barcode == {
        "B1": pytest.approx([10, 40, 30]),
        "B2": pytest.approx([0, 50, 36]),
    }


def test_latest_cards_ignore_stale_updates(spark, landing, target):
    stream = LatestCards(spark, target)
    landing.deliver(
        stream,
        ("1", make_timestamp(5), "new", [{"url": "u"}]),
        ("2", make_timestamp(1)),
        ("",),
    )
    landing.deliver_twice_over(
        stream,
        ("1", make_timestamp(4), "old"),
        ("2", make_timestamp(1), "tie"),
        ("3", None),
    )

    assert_rows(
        stream.read(),
        [
            ("1", 100, make_timestamp(5), "new", "u"),
            ("2", 201, make_timestamp(1), "tie", ""),
        ],
    )
    quarantined_df = stream.quarantine.read().select("row_id", "reason")
    assert_rows(quarantined_df, [(102, "blank_nmid"), (202, "no_time")])
