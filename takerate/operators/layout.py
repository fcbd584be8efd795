"""Column order and spreadsheet headers for the two wide reports.

Downstream sheets reference columns by position, so the order is part of the output format.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spreadsheet formula that displays the image at the URL in the cell to its left.
IMAGE_FORMULA = '=IMAGE(INDIRECT("RC[-1]"; FALSE))'

# Report columns and their headers, in output order. Existing sheets depend on the irregular
# spellings, including the Latin "C" in the barcode report's amount header.
CATALOG_LABELS = {
    "qr": "#QR",
    "create_date": "#ДатаЗаведенияТовара",
    "se": "#Сборный/Элементарный",
    "product_type": "#ТипТовара",
    "product": "#Товар",
    "link_photo": "#СсылкаНаФотоТовара",
}
PRODUCT_REPORT_LABELS = {
    **CATALOG_LABELS,
    "product_image": "#Фототовара",
    "commission_sum": "СредРеалюмиссия",
    "rk_avg": "СредняяРеальнаяКомиссия",
    "spp_avg": "Средспп",
    "kvv": "Средквб",
}
BARCODE_REPORT_LABELS = {
    **CATALOG_LABELS,
    "product_image": "#ФотоТовара",
    "account": "#Кабинет",
    "created_at": "#ДатаСоздания",
    "updated_at": "#ДатаИзменения",
    "barcode": "#Баркод",
    "nmid": "#АртикулSCU",
    "subject_name": "#Категория",
    "sa_name": "#АртикулПродавца",
    "photo_link": "#СсылкаНаФото",
    "card_image": "#Фото",
    "commission_sum": "#(Р)CредРеалКомиссия(РК)",
    "rk_avg": "#(%)СредняяРеальнаяКомиссия",
    "spp_avg": "#(%)СредСПП",
    "kvv": "#(%)СредКВВ",
}
REPORT_LABELS = {"qr": PRODUCT_REPORT_LABELS, "barcode": BARCODE_REPORT_LABELS}


def with_sheet_constants(df: DataFrame) -> DataFrame:
    """Add the two image formula columns and an empty ``account`` column for manual entry."""
    formula = F.lit(IMAGE_FORMULA)
    return df.withColumns(
        {"product_image": formula, "account": F.lit(""), "card_image": formula}
    )


def get_layout_columns(df: DataFrame, labels: Mapping[str, str]) -> list[str]:
    """Return the columns of ``labels`` that exist in ``df``, in layout order."""
    existing_columns = set(df.columns)
    return [name for name in labels if name in existing_columns]


def with_labels(report: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to their spreadsheet headers. Day columns keep their names."""
    return report.toDF(*(labels.get(name, name) for name in report.columns))
