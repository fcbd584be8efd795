import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from takerate.llm.batches import lengths_to_offsets, pack_binary
from takerate.llm.jaccard.join import JaccardJoin
from takerate.llm.jaccard.tiles import Tile
from takerate.llm.words import shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, split_words


def shingles(text):
    words = split_words(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts):
    sets = [shingles(text) for text in texts]
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(texts)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    labels = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [(n, len(sets[n]), labels[n]) for n in range(len(texts))], edges


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 60)
    chain_words = random_text(rng, 400).split()
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "two one",
        "la " * 9,
        "la " * 30,
        "la " * 4,
    ]
    corpus += [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(320)
    ]
    corpus += [
        f"{shared_prefix} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    # Sliding windows where only adjacent texts match, then prefixes just above and below the threshold.
    corpus += [" ".join(chain_words[n : n + 94]) for n in range(0, 300, 10)]
    corpus += [
        " ".join(f"w{n}" for n in range(size + 4)) for size in (100, 80, 63, 125, 157)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_clusters_and_pairs_match_brute_force(make_docs, texts, block_rows):
    expected_clusters, edges = brute_force_clusters(texts)
    join = JaccardJoin(make_docs(texts), block_rows=block_rows)

    assert sorted(row[:3] for row in join.groups().collect()) == expected_clusters
    first_occurrences = {texts.index(text) for text in texts}
    expected_pairs = {
        pair: similarity
        for pair, similarity in edges.items()
        if first_occurrences.issuperset(pair)
    }
    pairs = join.pairs().collect()
    assert len(pairs) == len(expected_pairs)
    assert {(a, b): similarity for a, b, similarity in pairs} == expected_pairs


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(make_docs):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
    ]
    rows += [
        (5, "another text"),
        (None, "no id"),
        (None, "NO ID"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs = make_docs(rows)
    deduplicated_df = JaccardJoin(docs).survivors()

    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.select("doc_id", "key").collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 3, 5, 7, 8, 9]
    assert {row.key for row in actual} == {"mine"}


def test_bitmap_filter_upper_bounds_overlap_and_prunes_disjoint_sets(texts):
    sample = [text for text in texts if split_words(text)][:150]
    sets = shingle_sets(pa.array(sample), 5)
    packed = pack_binary(
        np.concatenate(sets),
        lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
    )
    tile = Tile(pa.table({"shingles": packed, "side": [0] * len(sets)}), Fraction(4, 5))
    row_indices = np.arange(len(sets))

    bounds = np.array([tile.overlap_bounds(row, row_indices) for row in row_indices])
    overlaps = np.array([[len(np.intersect1d(a, b, True)) for b in sets] for a in sets])
    assert (bounds >= overlaps).all()
    max_similarity = bounds / (tile.sizes[:, None] + tile.sizes - bounds)
    assert (max_similarity < 0.5)[(overlaps == 0) & (tile.sizes > 50)].all()
