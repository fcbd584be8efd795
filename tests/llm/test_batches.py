from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from takerate.llm.batches import (
    lengths_to_offsets,
    pack_counts,
    slice_by_bytes,
    unpack_counts,
)

COUNTS = (
    st.integers(0, 300) | st.sampled_from([2**14 - 1, 2**14]) | st.integers(0, 2**52)
)


@given(st.lists(st.lists(COUNTS), min_size=1))
def test_packed_counts_round_trip_when_rows_are_reordered(rows):
    counts = np.array(list(chain(*rows)), np.int64)
    packed = pack_counts(counts, lengths_to_offsets([len(row) for row in rows]))
    assert unpack_counts(packed[::-1]).tolist() == list(chain(*reversed(rows)))


def test_small_counts_take_one_byte():
    packed = pack_counts(np.array([0, 1, 127, 128]), np.array([0, 3, 4]))
    assert packed.to_pylist() == [b"\x00\x01\x7f", b"\x80\x01"]


@given(st.lists(st.text("ab", max_size=12)), st.integers(1, 10))
def test_slices_cover_all_texts_and_only_single_text_slices_exceed_limit(
    texts, max_bytes
):
    chunks = [
        texts[row_slice]
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert list(chain(*chunks)) == texts
    assert all(len(chunk) == 1 or len("".join(chunk)) <= max_bytes for chunk in chunks)
