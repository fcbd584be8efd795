"""Publish both reports atomically as labelled CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.layout import REPORT_LABELS, with_labels
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.snapshots import SnapshotTable
from takerate.sources.csv_sheets import read_sheet

LABELS_SCHEMA = "report string, col_no int, label string"


class ReportExport:
    """Double-buffered export of the ``report_by_KEY.csv`` sheets and their ``labels``.

    Of the two snapshot directories, the most recently committed one is current.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._labels = SnapshotTable(spark, path, LABELS_SCHEMA, name="labels")

    def publish(
        self,
        reports: Mapping[str, DataFrame],
        *,
        header: bool = True,
        version: int | None = None,
    ) -> None:
        """Stage the reports, then make them current. An already published version is skipped."""
        if version is not None and self._labels.has(version):
            return
        staging_dir = self._labels.spare_folder()
        label_dfs = []
        for key, report in reports.items():
            labelled = with_labels(report, REPORT_LABELS[key])
            path = write_sheet(labelled, staging_dir, f"report_by_{key}", header=header)
            stored = (
                read_sheet(self.spark, path, line_breaks=True) if header else labelled
            )
            # Passing one joined literal to the JVM is much faster than passing one per column.
            column_positions = self.spark.tvf.posexplode(
                F.split(F.lit("\n".join(stored.columns)), "\n")
            )
            label_dfs.append(
                column_positions.select(F.lit(key), F.col("pos") + 1, "col")
            )
        labels = reduce(DataFrame.union, label_dfs).toDF("report", "col_no", "label")
        self._labels.publish(labels, version)

    def path(self, key: str) -> str:
        """Return the path of the current report for ``key`` (``qr`` or ``barcode``)."""
        return f"{self._labels.current_folder()}/report_by_{key}.csv"

    def labels(self) -> DataFrame:
        """Return the column labels of the current reports."""
        return self._labels.read()
