"""Publish both spreadsheet-ready reports for every account's workbook in a single run.

All workbooks are processed by the same Spark jobs and share output files, with the workbook as the
first column. Each workbook has its own reporting period, so day columns are numbered (``d01_rk``
to ``d30_total``, the anchor day) and the dated headers are written separately. Output layout::

    report_by_KEY.csv          report rows, sorted by workbook and key
    labels_by_KEY.csv          per-workbook header labels for the remaining columns
    refusals_by_KEY.parquet    validation errors (missing column, unknown qr) that blocked a report
    outcome/                   the status of each workbook's reports
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate import files
from takerate.jobs.workbooks import SUMMARY_TABS
from takerate.operators.attributes import describe_barcodes, spelt_totals
from takerate.operators.joins import skew_join
from takerate.operators.layout import REPORT_LABELS, with_sheet_constants
from takerate.operators.lines import dated_lines, with_iso_days
from takerate.operators.mapping import (
    deduplicate_sheet,
    join_totals_to_products,
    weight_by_mapping,
)
from takerate.operators.period import REPORT_DAYS
from takerate.operators.series import aggregate_daily_series
from takerate.operators.totals import DAILY_METRICS, merge_totals, period_metric_exprs
from takerate.plans.workbooks import EXPECTED_TABS
from takerate.session import materialize, make_scratch_path
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.snapshots import SnapshotTable
from takerate.sinks.tables import write_table
from takerate.sources.csv_sheets import read_sheet
from takerate.sources.tables import PRODUCT_ATTRIBUTES, HEADER_RENAMES, read_tables
from takerate.sources.workbooks import WorkbookTabs

ACCOUNT_KEYS = ["workbook"]
REQUIRED_COLUMNS = {
    "qr": SUMMARY_TABS,
    "barcode": {role: EXPECTED_TABS[role] for role in ("operations", "match", "cards")},
}
PHOTO_COLUMNS = {"qr": "link_photo", "barcode": "photo_link"}
# Maps each day column to its metric and the number of days before the anchor day.
DAY_COLUMNS = {
    f"d{day_no:02}_{metric}": (metric, REPORT_DAYS - day_no)
    for day_no in range(1, REPORT_DAYS + 1)
    for metric in DAILY_METRICS
}


def get_published_dir(spark: SparkSession, target: str) -> str:
    """Return the output directory of the latest completed run."""
    return SnapshotTable(spark, target, name="outcome").current_folder()


def publish_workbook_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_no: int | None = None,
    operations_tab: str = "operations",
    match_tab: str = "match",
    cards_tab: str = "cards",
    day_formats: Sequence[str] = ("dd.MM.yyyy",),
    strict: bool = True,
) -> DataFrame:
    """Publish each workbook's reports using the shared ``products`` catalog; return the outcome.

    ``status`` is ``bad_sheets`` if a required tab or column is missing, ``unknown_product`` if
    ``strict`` is set and a reported qr is not in the catalog, ``empty`` if there are no rows, and
    otherwise ``published``, with metrics read back from the export. A report that is not published
    keeps its previous rows and headers. Dates may be ISO or in any of ``day_formats``.

    Readers see the previous run until this one completes. ``run_no`` defaults to the next run
    number; a restarted run skips the reports it has already written.
    """
    target = target or make_scratch_path(spark, "workbook-reports")
    outcomes = SnapshotTable(spark, target, name="outcome")
    run_no = outcomes.version() + 1 if run_no is None else run_no
    if outcomes.has(run_no):
        return outcomes.read()
    output_dir = outcomes.spare_folder()
    previous_dir = outcomes.current_folder() if outcomes.has(0) else ""
    success_markers = {
        key: f"{output_dir}/outcome_by_{key}.parquet/_run_{run_no}"
        for key in REPORT_LABELS
    }
    pending_keys = [
        key
        for key, marker in success_markers.items()
        if not files.exists(spark, marker)
    ]
    if pending_keys:
        tab_names = {
            "operations": operations_tab,
            "match": match_tab,
            "cards": cards_tab,
        }
        sheet_rows, products = read_tables(spark, source, "sheet_rows", "products")
        workbooks = _Workbooks(sheet_rows, products, tab_names, day_formats)
    for key in pending_keys:
        rows = materialize(
            workbooks.product_rows() if key == "qr" else workbooks.barcode_rows()
        )
        errors = workbooks.missing_columns(key)
        if key == "qr":
            unmatched = rows.filter(F.isnull("product") & F.lit(strict))
            errors = errors.union(
                unmatched.select("workbook", F.lit("unknown_product"), "qr")
            )
            rows = rows.filter(F.isnotnull("product"))
        errors = write_table(errors, output_dir, f"refusals_by_{key}")
        statuses = workbooks.statuses(rows, errors)
        path = _export(rows, statuses, key, output_dir, previous_dir)
        write_table(
            _summarize_outcome(read_sheet(spark, path), statuses, key),
            output_dir,
            f"outcome_by_{key}",
        )
        files.touch(spark, success_markers[key])
    report_outcomes = read_tables(
        spark, output_dir, *(f"outcome_by_{key}" for key in REPORT_LABELS)
    )
    outcomes.publish(reduce(DataFrame.union, report_outcomes), run_no)
    return outcomes.read()


class _Workbooks:
    """The tabs of all workbooks, with totals of the reported lines in each workbook's period."""

    def __init__(
        self,
        sheet_rows: DataFrame,
        products: DataFrame,
        tab_names: Mapping[str, str],
        day_formats: Sequence[str],
    ) -> None:
        self._names = materialize(sheet_rows.select("workbook").distinct())
        self._products = products
        self._tab_names = tab_names
        self._tabs = {
            role: WorkbookTabs(sheet_rows, tab, [], EXPECTED_TABS[role])
            for role, tab in tab_names.items()
        }
        self._barcode_map = materialize(self._tabs["match"].table())

        operations = reduce(
            with_iso_days, day_formats, self._tabs["operations"].table()
        )
        lines = dated_lines(operations, type_names=None)
        totals = materialize(spelt_totals(lines, [*ACCOUNT_KEYS, "is_reported"]))
        anchors = totals.groupBy("workbook").agg(F.max("rr_dt").alias("anchor_day"))
        report_filter = F.col("is_reported") & (
            F.datediff("anchor_day", "rr_dt") < REPORT_DAYS
        )
        self._kept = materialize(
            skew_join(totals, anchors, ACCOUNT_KEYS).filter(report_filter)
        )

    def missing_columns(self, key: str) -> DataFrame:
        """Return a validation error for each required report column missing from a workbook."""
        errors = []
        for role, required in REQUIRED_COLUMNS[key].items():
            tabs = self._names.join(
                self._tabs[role].lacking(required), "workbook", "left"
            )
            missing_column = F.explode(F.coalesce("lacking", F.lit(list(required))))
            detail = F.concat_ws(".", F.lit(self._tab_names[role]), "column").alias(
                "detail"
            )
            status = F.lit("bad_sheets").alias("status")
            errors.append(
                tabs.withColumn("column", missing_column).select(
                    "workbook", status, detail
                )
            )
        return reduce(DataFrame.union, errors)

    def product_rows(self) -> DataFrame:
        """Return a row per workbook and reported qr, with null attributes if not in the catalog."""
        product_totals = join_totals_to_products(
            self._kept, self._barcode_map, scope=ACCOUNT_KEYS
        )
        catalog = deduplicate_sheet(self._products, "qr", *PRODUCT_ATTRIBUTES)
        return skew_join(
            _compute_report_metrics(product_totals, "qr"), catalog, ["qr"], "left"
        )

    def barcode_rows(self) -> DataFrame:
        cards = self._tabs["cards"].table().withColumnsRenamed(HEADER_RENAMES)
        attributes = describe_barcodes(
            self._kept, self._barcode_map, self._products, cards, ACCOUNT_KEYS
        )
        weighted_totals = weight_by_mapping(self._kept, self._barcode_map, ACCOUNT_KEYS)
        return _compute_report_metrics(weighted_totals, "barcode").join(
            attributes, [*ACCOUNT_KEYS, "barcode"]
        )

    def statuses(self, rows: DataFrame, errors: DataFrame) -> DataFrame:
        """Return each workbook's ``status``, and its ``anchor_day`` if it is published."""
        rejected = errors.groupBy("workbook").agg(F.min("status").alias("refusal"))
        anchors = rows.select("workbook", "anchor_day").distinct()
        joined = self._names.join(rejected, "workbook", "left").join(
            anchors, "workbook", "left"
        )
        default_status = F.when(F.isnull("anchor_day"), "empty").otherwise("published")
        anchor = F.when(F.isnull("refusal"), F.col("anchor_day")).alias("anchor_day")
        status = F.coalesce("refusal", default_status).alias("status")
        return materialize(joined.select("workbook", status, anchor))


def _compute_report_metrics(totals: DataFrame, key: str) -> DataFrame:
    keys = [*ACCOUNT_KEYS, "anchor_day", key]
    daily_series = aggregate_daily_series(merge_totals(totals, *keys, "rr_dt"), *keys)
    return daily_series.select(*keys, *period_metric_exprs(), "by_day")


def _export(
    rows: DataFrame, statuses: DataFrame, key: str, output_dir: str, previous_dir: str
) -> str:
    """Write rows and labels for published workbooks, carrying over previous output for the rest."""
    published = statuses.filter(F.col("status") == "published")
    day_exprs = [
        f"coalesce(by_day[date_sub(anchor_day, {days_ago})].{metric}, 0D) AS {name}"
        for name, (metric, days_ago) in DAY_COLUMNS.items()
    ]
    published_rows = with_sheet_constants(
        skew_join(rows, published, ACCOUNT_KEYS, "left_semi")
    )
    labels = published.select("workbook", F.posexplode(_labels(key))).select(
        "workbook", (F.col("pos") + 1).alias("col_no"), F.col("col").alias("label")
    )

    def upsert_sheet(name: str, sheet: DataFrame, sort_key: Column) -> str:
        sheet = sheet.selectExpr(
            *(f"string({column}) AS {column}" for column in sheet.columns)
        )
        if previous_dir:
            previous_sheet = read_sheet(
                sheet.sparkSession, f"{previous_dir}/{name}.csv"
            )
            sheet = sheet.unionByName(
                skew_join(previous_sheet, published, ACCOUNT_KEYS, "left_anti")
            )
        return write_sheet(sheet.orderBy("workbook", sort_key), output_dir, name)

    upsert_sheet(f"labels_by_{key}", labels, F.col("col_no").cast("int"))
    report = published_rows.selectExpr("workbook", *REPORT_LABELS[key], *day_exprs)
    return upsert_sheet(f"report_by_{key}", report, F.col(key))


def _labels(key: str) -> Column:
    day_labels = (
        f"date_sub(anchor_day, {days_ago}) || '_{metric.upper()}'"
        for metric, days_ago in DAY_COLUMNS.values()
    )
    return F.concat(
        F.lit(list(REPORT_LABELS[key].values())),
        F.expr(f"array({', '.join(day_labels)})"),
    )


def _summarize_outcome(export: DataFrame, statuses: DataFrame, key: str) -> DataFrame:
    total_expr = " + ".join(
        f"double({name})" for name in DAY_COLUMNS if name.endswith("total")
    )
    metrics = export.groupBy("workbook", F.lit("published").alias("status")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(PHOTO_COLUMNS[key]) != "").alias("n_photos"),
        F.sum(F.col("commission_sum").cast("double")).alias("commission_total"),
        F.sum(F.expr(total_expr)).alias("daily_total"),
    )
    return statuses.join(metrics, ["workbook", "status"], "left").select(
        "workbook",
        F.lit(key).alias("report"),
        "status",
        "anchor_day",
        *metrics.columns[2:],
    )
