import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from takerate.llm.packing import (
    pack_documents,
    plan_phases,
    schedule_allocations,
    assemble_sequences,
)
from takerate.llm.tokenizing import CachingEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

DOCS_SCHEMA = "doc_id long, source string, text string"
TEXT_FRAGMENTS = [
    *"ab7 \n\t'.é中!s",
    "'ll",
    "  ",
    "\xa0",
    "\x85",
    "\x1c",
    "\N{EM SPACE}",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for n_texts, max_fragments in [(3, 0), (3000, 12), (3000, 40)]:
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(n_texts)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            unpack_token_ids(ids) for ids in encoder.encode(pa.array(texts)).to_pylist()
        ] == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 9)), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_blockwise_schedule_matches_full_schedule_and_allocates_each_token_once(
    queues, window
):
    sizes = [size for size, _ in queues]
    phases = plan_phases(sizes, [Fraction(weight) for _, weight in queues])
    full_schedule = list(schedule_allocations(phases, 0, sum(sizes), window))
    boundaries = range(0, sum(sizes) + 3 * window, 3 * window)

    assert [
        allocation
        for a, b in pairwise(boundaries)
        for allocation in schedule_allocations(phases, a, b, window)
    ] == full_schedule
    all_positions = list(range(sum(sizes)))
    assert (
        sorted(
            input_pos + n
            for input_pos, _, length in full_schedule
            for n in range(length)
        )
        == all_positions
    )
    assert [
        output_pos + n for _, output_pos, length in full_schedule for n in range(length)
    ] == all_positions
    assert all(
        output_pos % window + length <= window
        for _, output_pos, length in full_schedule
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    sources = ["web"] * 6 + ["books"] * 3 + [None]
    records = [
        (rng.choice(sources), random_text(rng, rng.randint(1, 90))) for _ in range(200)
    ]
    records += [
        ("web", random_text(rng, 3000)),
        *((f"tiny{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    return [(n, source, text) for n, (source, text) in enumerate(records)]


def test_documents_round_trip_through_full_proportionally_mixed_sequences(
    make_docs, rows
):
    segments_df = pack_documents(
        make_docs(rows, DOCS_SCHEMA), get_tokenizer_path(), end_id=1, window=200
    )
    sequences_df = assemble_sequences(segments_df, pad_id=7, window=200)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    tokens_by_doc = defaultdict(list)
    mixtures = defaultdict(Counter)
    for segment in sorted(segments_df.collect()):
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        token_ids = unpack_token_ids(sequences[segment.sequence_id].ids)[
            segment.offset :
        ][: segment.length]
        tokens_by_doc[segment.doc_id] += token_ids
        mixtures[segment.sequence_id][segment.source] += segment.length

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, _, text in rows
    }
    totals = sum(mixtures.values(), Counter())
    *full_sequences, last_sequence = (sequences[n] for n in range(len(sequences)))
    assert unpack_token_ids(last_sequence.ids)[last_sequence.n_tokens :] == [7] * (
        200 - totals.total() % 200
    )
    for sequence in full_sequences:
        assert sequence.n_tokens == 200
        for source in ("web", "books", ""):
            expected_tokens = 200 * totals[source] / totals.total()
            assert mixtures[sequence.sequence_id][source] == pytest.approx(
                expected_tokens, abs=2
            )


def test_explicit_shares_hold_until_source_is_exhausted_regardless_of_partitioning(
    make_docs, rows
):
    docs = make_docs([*rows, rows[0], (None, "web", "no id")], DOCS_SCHEMA)
    segments, repartitioned_segments = (
        pack_documents(
            df, get_tokenizer_path(), end_id=1, window=100, shares={"books": 0.75}
        )
        .orderBy("sequence_id", "offset")
        .collect()
        for df in (docs, docs.repartition(3))
    )
    assert segments == repartitioned_segments
    assert sum(segment.start == 0 for segment in segments) == len(rows) + 2
    book_token_counts = Counter()
    for segment in segments:
        book_token_counts[segment.sequence_id] += segment.length * (
            segment.source == "books"
        )
    *counts_before_exhaustion, _ = (n for n in book_token_counts.values() if n)
    assert len(counts_before_exhaustion) > 20 and set(counts_before_exhaustion) <= {
        74,
        75,
        76,
    }


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_token_ids_round_trip_at_uint16_boundary(make_docs, end_id):
    docs = make_docs([(1, "web", "a few words"), (2, "web", None)], DOCS_SCHEMA)
    segments = pack_documents(docs, get_tokenizer_path(), end_id=end_id).collect()
    token_ids = Tokenizer.from_file(get_tokenizer_path()).encode("a few words").ids
    assert {row.doc_id: unpack_token_ids(row.ids) for row in segments} == {
        1: [*token_ids, end_id],
        2: [end_id],
    }
