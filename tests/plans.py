"""Look at physical plans."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_query_plan(rows: DataFrame) -> str:
    """The formatted plan. Once the rows have been collected it shows what actually ran."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def count_scans(rows: DataFrame, file_name: str) -> int:
    """How often a file was scanned for rows that have been collected."""
    tree, *steps = re.split(r"\n\n+(?=\(\d+\) )", get_query_plan(rows))
    ran = tree.partition("== Initial Plan ==")[0]
    return sum(file_name in step and step.split()[0] in ran for step in steps)


def assert_native_equi_joins(rows: DataFrame) -> None:
    """No step leaves the JVM and no join pairs all rows with all."""
    plan = get_query_plan(rows)
    for step in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert step not in plan
