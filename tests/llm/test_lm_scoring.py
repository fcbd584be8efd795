import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from takerate.llm import lm_scoring
from takerate.llm.mixture_weights import (
    CLASSES_PER_ORDER,
    encode_event_keys,
    fit_weights,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


def markov_text(rng, n_words):
    """Generate text from a second-order Markov chain with 10% random noise."""
    words = [rng.randrange(12), rng.randrange(12)]
    while len(words) < n_words:
        words.append(
            (words[-1] + 5 * words[-2]) % 12
            if rng.random() < 0.9
            else rng.randrange(40)
        )
    return " ".join(f"W{word}" for word in words)


def trigrams(text):
    tokens = ["<start> ", "<start> ", *split_words(text), "<end> "]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_score(text, ngram_counts, context_counts, weights):
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    base_score = score = 0
    for trigram in trigrams(text):
        suffixes = [trigram[-n:] for n in (1, 2, 3) if context_counts[trigram[-n:-1]]]
        bucket = (
            len(suffixes) * CLASSES_PER_ORDER
            + context_counts[suffixes[-1][:-1]].bit_length()
        )
        estimates = [
            1 / (vocab_size + 1),
            *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in suffixes),
        ]
        assert sum(weights[bucket][: len(estimates)]) == pytest.approx(1)
        score += math.log10(
            sum(weight * p for weight, p in zip(weights[bucket], estimates))
        )
        base_score += math.log10(
            (ngram_counts[trigram[-1:]] + 1) / (context_counts[()] + vocab_size + 1)
        )
    n_in_vocab = sum(ngram_counts[trigram[-1:]] > 0 for trigram in trigrams(text))
    return len(trigrams(text)), n_in_vocab, context_counts[()], base_score, score


def test_scores_match_brute_force_and_beat_unigram_baseline(make_docs, monkeypatch):
    rng = random.Random(8)
    texts = [
        markov_text(rng, rng.randint(2, 80)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts += [f"w1 unseen{n} w2" for n in range(5)]
    train_trigrams = [
        gram for n, text in enumerate(texts) if n % 5 for gram in trigrams(text)
    ]
    ngram_counts = Counter(gram[-n:] for gram in train_trigrams for n in (1, 2, 3))
    context_counts = Counter(gram[-n:-1] for gram in train_trigrams for n in (1, 2, 3))
    fitted_weights = []

    def spy_fit_weights(*args):
        fitted_weights.append(fit_weights(*args))
        return fitted_weights[0]

    monkeypatch.setattr(lm_scoring, "fit_weights", spy_fit_weights)
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 2000)
    rows = lm_scoring.score_texts(
        make_docs(texts), held_out=F.col("doc_id") % 5 == 0
    ).collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row[2:7] == pytest.approx(
            brute_force_score(
                texts[row.doc_id], ngram_counts, context_counts, *fitted_weights
            )
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )


def test_scores_are_zero_without_training_data(make_docs):
    docs = make_docs([(None, "a b"), (1, "word " * 1_000_000), (1, None)])
    rows = lm_scoring.score_texts(docs, held_out=F.lit(True), order=2).collect()
    assert sorted(row[2:7] for row in rows) == [
        (n, 0, 0, 0, 0) for n in (1, 3, 1_000_001)
    ]


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    rare_bucket = 2 * CLASSES_PER_ORDER + 1
    frequent_bucket = 2 * CLASSES_PER_ORDER + 9
    buckets = np.array([rare_bucket, rare_bucket, frequent_bucket, frequent_bucket])
    keys = encode_event_keys(
        buckets, [np.array([0.5, 0, 0.5, 0]), np.array([0, 0.5, 0, 0.5])]
    )
    weights = fit_weights(
        keys, np.array([9000, 1000, 2000, 8000]), order=2, uniform=1e-9
    )

    assert weights[rare_bucket] == pytest.approx([0, 0.9, 0.1], abs=1e-3)
    assert weights[frequent_bucket] == pytest.approx([0, 0.2, 0.8], abs=1e-3)
    assert weights[frequent_bucket + 5] == pytest.approx(weights[frequent_bucket])
