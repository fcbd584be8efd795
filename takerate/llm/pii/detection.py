"""Detect and redact PII. Candidates, votes and scores are all computed as column expressions.

Fitting takes one scan to count evidence bitmasks. Detection takes one more, with no shuffle.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.columns import (
    let,
    redact,
    array_scan,
    unique_column_name,
    sanitize_text,
)
from takerate.llm.pii.labelers import (
    CONTEXT_CHARS,
    PII_PATTERNS,
    select_by_pattern,
    evidence,
)
from takerate.llm.pii.supervision import N_VOTE_BITS, SpanModel, fit_span_model

# Selects the positive-vote bits of an evidence bitmask. The lowest bit is the regex labeler's.
POSITIVE_VOTE_MASK = sum(1 << bit for bit in range(0, N_VOTE_BITS, 2))


def fit_pii_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per PII kind from the candidates in ``text``. No labels are required.

    A kind with no candidates keeps the labelers' prior accuracies.
    """
    candidates = docs.select(F.inline(_find_candidates()))
    counts = defaultdict(dict)
    for pattern_idx, bitmask, n_spans in (
        candidates.groupBy("rank", "evidence").count().collect()
    ):
        counts[pattern_idx][bitmask] = n_spans
    return {
        spec.kind: fit_span_model(counts[pattern_idx])
        for pattern_idx, spec in enumerate(PII_PATTERNS)
    }


def with_pii(
    docs: DataFrame,
    models: Mapping[str, SpanModel],
    *,
    min_score: float = 0.5,
    output: str = "pii",
) -> DataFrame:
    """Add or replace a column of ``(kind, start, end, score, is_certain)`` spans found in ``text``.

    The full text is scanned. Well-formed email addresses, IP addresses, card numbers and
    international phone numbers are *certain* and always reported. Any other candidate needs a
    positive vote and a score above ``min_score``, and must not be nested in an earlier span.
    Candidates of the same kind are leftmost, non-overlapping matches. Offsets are in code points
    with an exclusive end, and spans are sorted by start, then by kind. Null or empty text has no
    spans. Duplicate rows are not deduplicated.
    """

    def to_scored_span(candidate: Column) -> Column:
        pattern_idx = candidate["rank"]
        bitmask = candidate["evidence"]
        can_be_certain = F.lit([spec.is_certain for spec in PII_PATTERNS])[pattern_idx]
        return F.struct(
            *(candidate[name].alias(name) for name in ("start", "rank", "end")),
            _score_candidate(models, pattern_idx, bitmask).alias("score"),
            (can_be_certain & (bitmask % 2 == 1)).alias("is_certain"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        running_max_ends = array_scan(
            F.transform(spans, lambda span: span["end"]), F.greatest
        )
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: span["is_certain"] | (span["end"] > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit([spec.kind for spec in PII_PATTERNS])[span["rank"]].alias("kind")
        return F.struct(
            kind,
            *(
                span[name].alias(name)
                for name in ("start", "end", "score", "is_certain")
            ),
        )

    positive_candidates = F.filter(
        _find_candidates(),
        lambda candidate: candidate["evidence"].bitwiseAND(POSITIVE_VOTE_MASK) > 0,
    )
    accepted = F.filter(
        F.transform(positive_candidates, to_scored_span),
        lambda span: span["is_certain"] | (span["score"] > min_score),
    )
    spans = let(F.sort_array(accepted), drop_nested_spans)
    return docs.withColumn(output, F.transform(spans, to_output_span))


def redact_pii(
    docs: DataFrame, models: Mapping[str, SpanModel], *, min_score: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind in brackets, keeping all rows and columns."""
    spans_col = unique_column_name(docs, "pii")
    annotated_docs = with_pii(docs, models, min_score=min_score, output=spans_col)
    return annotated_docs.withColumn(
        "text", redact(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


@cache
def _find_candidates() -> Column:
    """Return the matches of all PII patterns in ``text`` as ``(rank, start, end, evidence)``.

    A single expression handles every pattern, keyed by its index (``rank``) in ``PII_PATTERNS``.
    One copy per pattern would produce a plan that takes seconds to build and that every task has
    to deserialize.
    """

    def search(text: Column) -> Column:
        def get_triggered_indices(trigger: str | None) -> Column:
            indices = F.lit(
                [
                    pattern_idx
                    for pattern_idx, spec in enumerate(PII_PATTERNS)
                    if spec.trigger == trigger
                ]
            )
            return (
                F.when(text.rlike(trigger), indices).otherwise(F.array())
                if trigger
                else indices
            )

        indices = F.concat(
            *map(
                get_triggered_indices,
                dict.fromkeys(spec.trigger for spec in PII_PATTERNS),
            )
        )
        return F.flatten(
            F.transform(indices, lambda pattern_idx: _matches(pattern_idx, text))
        )

    return let(sanitize_text(), search)


def _matches(pattern_idx: Column, text: Column) -> Column:
    """Return the candidates for one PII pattern.

    Splitting on the same regex yields the text between matches, which gives each match's offsets
    and context without rescanning the text per match.
    """

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_candidate(span: Column, i: Column, ends: Column) -> Column:
            left_context = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            right_context = F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))
            candidate = F.struct(
                pattern_idx.alias("rank"),
                (ends[i + 1] - F.length(span)).alias("start"),
                ends[i + 1].alias("end"),
                let(
                    left_context,
                    lambda context: evidence(pattern_idx, span, context, right_context),
                ).alias("evidence"),
            )
            min_length = F.lit([spec.min_length for spec in PII_PATTERNS])[pattern_idx]
            return F.when(F.length(span) >= min_length, candidate)

        segment_lengths = F.transform(
            spans, lambda span, i: F.length(gaps[i]) + F.length(span)
        )
        candidates = let(
            array_scan(segment_lengths, operator.add),
            lambda ends: F.transform(
                spans, lambda span, i: build_candidate(span, i, ends)
            ),
        )
        return F.filter(candidates, lambda candidate: candidate.isNotNull())

    def build_if_matched(spans: Column) -> Column:
        split_text = select_by_pattern(
            pattern_idx, lambda spec: F.split(text, spec.pattern)
        )
        candidates = let(split_text, lambda gaps: build_candidates(spans, gaps))
        return F.when(F.size(spans) > 0, candidates).otherwise(F.array())

    spans = select_by_pattern(
        pattern_idx, lambda spec: F.regexp_extract_all(text, F.lit(spec.pattern), 0)
    )
    return let(spans, build_if_matched)


def _score_candidate(
    models: Mapping[str, SpanModel], pattern_idx: Column, bitmask: Column
) -> Column:
    weights = F.lit([list(models[spec.kind].weights) for spec in PII_PATTERNS])[
        pattern_idx
    ]
    bias = F.lit([models[spec.kind].bias for spec in PII_PATTERNS])[pattern_idx]
    terms = F.transform(weights, lambda weight, i: weight * F.getbit(bitmask, i))
    log_odds = F.aggregate(terms, bias, lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-log_odds))
