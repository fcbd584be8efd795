"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takerate.llm.automata import compile_patterns
from takerate.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    *"token SECRET ApiKey api_key passwd AKIA ABCD1234 0123456789ab ſecret é 中".split()
]
TEXT_FRAGMENTS += [*"=:\"' \n.f", "=", " = ", "\N{GRINNING FACE}"]

patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "c"]),
    lambda children: st.one_of(
        st.builds("{}{}".format, children, children),
        st.builds("({}|{})".format, children, children),
        st.builds(
            "({}){}".format, children, st.sampled_from([*"?*+", "{2}", "{2,}", "{0,2}"])
        ),
    ),
    max_leaves=5,
)


def brute_force_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(patterns, min_size=1, max_size=3), st.text("abc", max_size=7))
def test_automata_match_python_regex_engine(regexes, text):
    data = text.encode()
    match_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(regexes[0], text[:end])
    ]
    assert compile_patterns(regexes[:1]).longest(data, 0) == max(
        match_ends, default=None
    )

    reverse_dfa = compile_patterns(regexes, anchored=False, backwards=True)
    states = reverse_dfa.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
    assert reverse_dfa.accepts[states].tolist() == [
        sum(
            bool(re.match(pattern, text[start:])) << n
            for n, pattern in enumerate(regexes)
        )
        for start in range(len(text))
    ]


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).moves) == 5
    assert (
        len(compile_patterns(["(aa|a)*"]).moves)
        == len(compile_patterns(["a*"]).moves)
        == 2
    )


@pytest.mark.parametrize("pattern", [r"\bkey", "^key", "a+?", "(?=a)b", r"(a)\1"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="cannot express"):
        compile_patterns([pattern])


def test_spans_match_reference_regexes(make_docs):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 300))) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "secret=token: abcdefgh",
        "token=",
        "abcdefgh",
        "f" * 23,
        "f",
        "f" * 24,
    ]
    texts += ["é" * 600_000 + "AKIA" + "Z" * 5000 + " token" + " " * 3000 + "=123456"]
    actual = {
        row.doc_id: row.secrets for row in with_secrets(make_docs(texts)).collect()
    }
    assert actual == {n: brute_force_spans(text) for n, text in enumerate(texts)}
    assert {span.kind for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_known_formats_are_redacted(make_docs):
    pem_boundary = "-----{0} RSA PRIVATE KEY-----"
    expected = {
        "ü ghp_" + "X" * 36 + " ü": "ü [GITHUB_TOKEN] ü",
        "db://ann:not-real@host": "db[URL_PASSWORD]host",
        pem_boundary.format("BEGIN")
        + "\nTUFERSBVUA==\n"
        + pem_boundary.format("END")
        + ".": "[PRIVATE_KEY].",
        'token = "' + "ab12" * 8 + '"': '[ASSIGN]"',
        "ghp_short and a secret: no": "ghp_short and a secret: no",
        None: None,
    }
    docs = make_docs(list(expected))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == list(expected.values())
