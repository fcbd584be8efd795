import pyarrow.parquet as pq
import pytest

from takerate import cli
from takerate.sources.csv_sheets import read_sheet
from tests.building import make_source_table, day, line
from tests.comparing import assert_rows


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_queries_jobs_and_streams(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert {
        "report_by_qr",
        "run_nightly",
        "estimate_payouts",
        "stream_rate_alerts",
    } <= set(help_words)


def test_query_accepts_options_and_saves_result(spark, make_source, target):
    source = make_source(operations=[line(on=on) for on in (1, 2, 3, 4)])
    options = ["--key", "barcode", "--days", "2", "--anchor", str(day(3))]
    cli.main(
        ["period_summary", source, *options, "--save-to", target, "--save-as", "csv"]
    )

    saved_df = read_sheet(spark, f"{target}/period_summary.csv")
    assert_rows(saved_df.select("barcode", "commission_sum"), [("B1", "40.0")])


def test_stream_processes_available_data_and_terminates(
    spark, make_source, tmp_path_factory, target
):
    landing_dir = tmp_path_factory.mktemp("landing")
    pq.write_table(
        make_source_table("operations", [line("B1"), line("B2")]),
        landing_dir / "load.parquet",
    )
    source = make_source(barcode_map=[("B1", "Q1")])
    cli.main(["stream_unmapped_alerts", str(landing_dir), target, "--source", source])

    assert_rows(spark.read.parquet(f"{target}/alerts").select("barcode"), [("B2",)])
