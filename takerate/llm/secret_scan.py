"""Detect credentials in text, scanning for all rules in a single pass over the bytes.

The rules are compiled into one minimal DFA that runs in reverse, so its state at each byte
identifies the rules with a match starting there. Only those few positions are then scanned forward
to find the match end. The per-byte cost is independent of the rule count, with no backtracking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.llm.automata import SEPARATOR, compile_patterns
from takerate.llm.batches import make_text_udf, unpack_binary
from takerate.llm.columns import redact, unique_column_name, sanitize_text


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the longest ``lead`` prefix followed by the longest ``secret``.

    The reported span covers both. A match whose secret is shorter than ``min_length`` bytes is
    dropped, and its range is not rescanned.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    ignore_case: bool = False

    def pattern(self, *parts: str) -> str:
        return "(?i)" * self.ignore_case + "".join(f"({part})" for part in parts)


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github_token", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe_key", r"[sr]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_length=30,
    ),
    SecretRule(
        "bearer_token", r"[A-Za-z0-9+/_.=-]+", min_length=20, lead=r"Bearer\x20+"
    ),
    SecretRule(
        "url_password",
        r"[A-Za-z0-9%!$*+_.=-]+@",
        min_length=4,
        lead=r"://[A-Za-z0-9_.-]+:",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


def with_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    output: str = "secrets",
) -> DataFrame:
    """Add or replace a column of ``(kind, start, end)`` spans found in ``text``.

    The full text is scanned. Each rule's matches are leftmost and non-overlapping, but matches of
    different rules may overlap. Offsets are in code points with an exclusive end, and spans are
    sorted by start, then by rule. Null or empty text has no spans. Rows are scanned without a
    shuffle, so duplicate rows are not deduplicated.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        output, make_text_udf(_SecretScanner(rules).scan, schema)(sanitize_text())
    )


def redact_secrets(
    docs: DataFrame, *, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Replace each secret in ``text`` with its kind in brackets, keeping all rows and columns."""
    spans_col = unique_column_name(docs, "secrets")
    annotated_docs = with_secrets(docs, rules=rules, output=spans_col)
    return annotated_docs.withColumn(
        "text", redact(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        full_patterns = [rule.pattern(rule.lead, rule.secret) for rule in rules]
        self.starts = compile_patterns(full_patterns, anchored=False, backwards=True)
        self.leads = [compile_patterns([rule.pattern(rule.lead)]) for rule in rules]
        self.secrets = [compile_patterns([rule.pattern(rule.secret)]) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(texts, np.uint8)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_indices, ends = (
            np.array(self._matches(data), np.int64).reshape(-1, 3).T
        )

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        text_char_starts, char_starts, char_ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (text_starts, starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, char_starts - text_char_starts, char_ends - text_char_starts],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), spans
        )

    def _matches(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Return a sorted list of ``(start byte, rule index, end byte)`` for all matches."""
        states = self.starts.run(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.starts.accepts != 0).take(states))
        text = data.tobytes()
        last_match_ends = [0] * len(self.rules)
        matches = []
        for start, rule_mask in zip(
            candidate_starts.tolist(),
            self.starts.accepts[states[candidate_starts]].tolist(),
        ):
            for rule_idx in range(rule_mask.bit_length()):
                if not rule_mask >> rule_idx & 1 or start < last_match_ends[rule_idx]:
                    continue
                secret_start = self.leads[rule_idx].longest(text, start)
                end = self.secrets[rule_idx].longest(text, secret_start)
                if end is not None:
                    last_match_ends[rule_idx] = end
                    if end - secret_start >= self.rules[rule_idx].min_length:
                        matches.append((start, rule_idx, end))
        return matches
