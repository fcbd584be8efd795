import random

import numpy as np
import pytest

from takerate.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    filter_identified_languages,
    with_language,
)
from tests.llm.corpora import random_text, table

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Use ten synthetic languages so that the bitmasks span more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(consonant + vowel for consonant in consonants for vowel in "aei")
    for n, consonants in enumerate("bcd cdf dfg ghj jkl lmn npq qrs stv жшщ".split())
}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(4)
    rows = [
        (0, random_text(rng, 300, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(9)
    ]
    rows += [
        (0, random_text(rng, 100, SYLLABLES["l8"]), "l0"),
        (0, None, "l1"),
        (0, "zzz", None),
    ]
    return fit_language_filters(table(spark, rows, LABELLED_DOCS_SCHEMA))


def predict_languages(docs, filters):
    return [
        row.language for row in with_language(docs, filters).orderBy("doc_id").collect()
    ]


def test_classifies_unseen_texts_despite_label_noise(make_docs, filters):
    rng = random.Random(5)
    expected = list(SYLLABLES) * 10
    docs = make_docs(
        [random_text(rng, 8, SYLLABLES[lang]).title() for lang in expected]
    )
    predictions = predict_languages(docs, filters)
    assert [row.lang for row in predictions] == expected
    assert all(0.7 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(make_docs, filters):
    texts = [
        None,
        "",
        "12 + 3",
        "\N{GRINNING FACE}",
        "\N{COMBINING ACUTE ACCENT}",
        "中文",
    ]
    *non_alphabetic, unseen_script = predict_languages(make_docs(texts), filters)
    assert set(non_alphabetic) == {("und", 0.0)}
    assert unseen_script.lang in SYLLABLES and unseen_script.score == 0


def test_prediction_uses_full_text(make_docs, filters):
    rng = random.Random(6)
    text = f"{random_text(rng, 100_000, SYLLABLES['l0'])} {random_text(rng, 200_000, SYLLABLES['l9'])}"
    assert predict_languages(make_docs([text]), filters)[0].lang == "l9"


def test_saturated_filter_false_positives_do_not_change_prediction(make_docs, filters):
    masks = filters.masks.copy()
    saturated_index = filters.languages.index("l3")
    noise = np.random.default_rng(0).random(masks.shape[1]) < 0.9
    masks[saturated_index // 8] |= noise.astype(np.uint8) << saturated_index % 8
    rng = random.Random(7)
    mixed_text = f"{random_text(rng, 300, SYLLABLES['l9'])} {random_text(rng, 300, 'ωψ χφ υτ σρ πο ξν')}"
    predictions = predict_languages(
        make_docs([mixed_text]), LanguageFilters(filters.languages, masks)
    )
    assert predictions[0].lang == "l9"


def test_filter_keeps_identified_languages_and_preserves_columns(
    spark, make_docs, filters
):
    docs = make_docs(
        [(1, "Bacade dici"), (1, "Bacade dici"), (2, "中文"), (3, "42"), (4, None)]
    )
    assert filter_identified_languages(docs, filters).collect() == docs.collect()[:2]

    empty_filters = fit_language_filters(
        table(spark, [(1, "text", None)], LABELLED_DOCS_SCHEMA)
    )
    assert {row.lang for row in predict_languages(docs, empty_filters)} == {"und"}
    assert filter_identified_languages(docs, empty_filters).count() == 3
