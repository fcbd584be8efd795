"""Extract the URL of a listing's main photo."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def photo_link_from_json(photos: Column) -> Column:
    """Return the first photo's ``big`` if the key exists, else ``url``, from a strict JSON array.

    Invalid JSON, any other structure and non-string values all yield ``''``. VARIANT is the only
    type that distinguishes a JSON null from a missing key and accepts mixed-type arrays.
    """
    first_photo = F.try_variant_get(F.try_parse_json(photos), "$[0]", "variant")
    link = F.coalesce(
        F.try_variant_get(first_photo, "$.big", "variant"),
        F.try_variant_get(first_photo, "$.url", "variant"),
    )
    return F.when(F.schema_of_variant(link) == "STRING", link.cast("string")).otherwise(
        ""
    )


def photo_link_from_list(photos: Column) -> Column:
    """Return the first photo's non-null ``big``, else ``url``, else ``''``, from a parsed array."""
    first_photo = F.get(photos, 0)
    return F.coalesce(first_photo["big"], first_photo["url"], F.lit(""))
