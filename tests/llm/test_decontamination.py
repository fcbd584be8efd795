import random
import re

import pytest

from takerate.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.corpora import LOWER_ASCII, EDGE_CASE_TEXTS, random_text, table

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for ngram in (item[n : n + 10] for n in range(max(len(item) - 9, 1)) if item):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_window_bytes", [1 << 20, 3000])
def test_contamination_matches_brute_force(spark, make_docs, max_window_bytes):
    rng = random.Random(3)
    items = [(n, random_text(rng, rng.randint(10, 30))) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "ÄÖ äö"),
        (22, "ka ka"),
        (23, None),
        (None, "one"),
    ]
    texts = [*EDGE_CASE_TEXTS, "ka ka ka kaka", "äö äö", "someone"]
    for _ in range(60):
        quoted_words = rng.choice(items[:12])[1].split()[rng.randint(0, 3) :][
            : rng.randint(8, 25)
        ]
        passage = rng.choice([" ", ",\n", "_", " -- "]).join(quoted_words)
        texts.append(
            f"{random_text(rng, rng.randint(0, 9))} {passage.title()}{rng.choice(['', '! su'])}"
        )

    result_df = with_contamination(
        make_docs(texts),
        table(spark, items, BENCHMARK_SCHEMA),
        max_window_bytes=max_window_bytes,
    )
    actual = {row.doc_id: row.contamination[:3] for row in result_df.collect()}
    assert actual == {
        n: brute_force_contamination(text, items) for n, text in enumerate(texts)
    }


def test_passage_offsets_refer_to_original_text(spark, make_docs):
    text = (
        "\N{GRINNING FACE} é " * 300_000 + "so: WHAT is -- the\nanswér?! Nobody knows."
    )
    items = table(spark, [(1, "What is the answér")], BENCHMARK_SCHEMA)
    (passage,) = (
        with_contamination(make_docs([text]), items).first().contamination.passages
    )
    assert text[passage.start : passage.end] == "WHAT is -- the\nanswér"


def test_only_contaminated_rows_are_dropped(spark, make_docs):
    docs = make_docs(
        [(1, "x Red, fox"), (2, "red foxes"), (2, "red foxes"), (None, None)]
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(1, "red fox")], BENCHMARK_SCHEMA)
    )
    assert clean_docs.collect() == docs.collect()[1:]
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 4
