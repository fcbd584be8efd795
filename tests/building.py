"""Build small settlement tables for tests. All data is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from takerate.sources.tables import SCHEMAS

SALE = "Продажа"
RETURN = "Возврат"
LOGISTICS = "Логистика"
PENALTY = "Штраф"


def day(n: int) -> date:
    """Return day ``n`` of March 2024; out-of-range values roll over into other months."""
    return date(2024, 2, 29) + timedelta(n)


def make_timestamp(n: int, hour: int = 3) -> datetime:
    return datetime(2024, 2, 29, hour, tzinfo=UTC) + timedelta(n)


def line(
    barcode="B1", kind=SALE, on=1, retail="100", pay="80", spp="5", **cells
) -> dict:
    """Build a raw settlement line. ``on`` is a day number or a raw ``rr_dt`` value."""
    return {
        "barcode": barcode,
        "supplier_oper_name": kind,
        "rr_dt": str(day(on)) if isinstance(on, int) else on,
        "retail_amount": retail,
        "ppvz_for_pay": pay,
        "ppvz_spp_prc": spp,
        "loaded_at": make_timestamp(40),
        **cells,
    }


def make_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_source_table(
    name: str, rows: Sequence[dict | tuple], first_row_id: int = 1
) -> pa.Table:
    """Build a source table, assigning ``row_id`` in input order. Missing fields are null."""
    rows_with_ids = [
        {"row_id": row_id, **row} if isinstance(row, dict) else (row_id, *row)
        for row_id, row in enumerate(rows, first_row_id)
    ]
    return make_arrow_table(SCHEMAS[name], rows_with_ids)


def table(
    spark: SparkSession, name: str, rows: Sequence, first_row_id: int = 1
) -> DataFrame:
    return spark.createDataFrame(make_source_table(name, rows, first_row_id))


def write_source(folder: Path, base_dir: str | None = None, **rows: Sequence) -> str:
    """Write all six tables in descending ``row_id`` order so nothing can rely on file order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = make_source_table(name, rows.get(name, []))
        if base_dir:
            base_table = pq.read_table(f"{base_dir}/{name}.parquet")
            arrow_table = pa.concat_tables(
                [arrow_table, base_table.cast(arrow_table.schema)]
            )
        pq.write_table(
            arrow_table.sort_by([("row_id", "descending")]), folder / f"{name}.parquet"
        )
    return str(folder)
