"""Column expressions shared by several operators. All are evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTF_32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an array under ``combine``, including the initial value of zero.

    Appending copies the array, so values are processed in blocks to avoid quadratic cost on long
    arrays.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_in_blocks(values: Column) -> Column:
        block_size = F.greatest(F.lit(32), F.ceil(F.sqrt(F.size(values)))).cast("int")

        def append_block(acc: Column, offset: Column) -> Column:
            block = F.aggregate(
                F.slice(values, offset + 1, block_size),
                F.slice(acc, -1, 1),
                append_value,
            )
            return F.concat(acc, F.slice(block, 2, block_size))

        offsets = F.sequence(F.lit(0), F.size(values), block_size)
        return F.aggregate(offsets, F.array(F.lit(0).cast("long")), append_block)

    return let(values, scan_in_blocks)


def redact(text: Column, spans: Column) -> Column:
    """Replace spans ``(kind, start, end)``, in code points and sorted by start, with ``[KIND]``.

    Overlapping spans are merged and labelled with the kind of the first. Text without spans is
    returned unchanged.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        segment = F.substring(
            encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(UTF_32_BYTE_ORDER_MARK), segment), "UTF-32")

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_utf32(encoded, max_ends[index], span["start"])
            return F.when(span["start"] >= max_ends[index], F.concat(prefix, label))

        suffix = slice_utf32(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    ends = F.transform(spans, lambda span: span["end"])
    # UTF-32 uses four bytes per code point, so slicing does not rescan the text from the start.
    redacted = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda encoded: let(
            array_scan(ends, F.greatest),
            lambda max_ends: replace_spans(encoded, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
