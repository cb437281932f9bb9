"""Test the string kernel against n-gram sets, and language identification on held-out texts."""

from itertools import permutations

import numpy as np
import pytest

from airshed.llm.examples import sample_per_label
from airshed.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    StringKernel,
    fit_language_model,
    ngram_spectrum,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_prose(i, 40, lang), lang)
        for i, lang in enumerate(["en"] * 300 + list(SYLLABLES) * 30)
    ]
    rows += [
        rows[0],
        (None, generate_prose(1), "no id"),
        (900, None, "no text"),
        (901, "123", "no letter"),
        (902, generate_prose(2)),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)),
        LanguageTrainingConfig(per_language=50, landmarks=64),
    )


def test_kernel_counts_shared_ngrams_once():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    landmarks = ["banana", "Été"]
    texts = ["BANANA banana", "été à Nantes", "x"]
    kernel = StringKernel.of(
        np.array([ngram_spectrum(text, 3) for text in landmarks]), 3, passage_length=13
    )
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / (len(extract_ngrams(a)) * len(extract_ngrams(b))) ** 0.5
            for b in landmarks
        ]
        for a in texts
    ]
    np.testing.assert_allclose(kernel.against_landmarks(texts), expected)
    passages = ["été à Nantes", "BANANA banana"]
    np.testing.assert_allclose(
        kernel.against_landmarks(["".join(passages)])[0], np.mean(expected[:2], axis=0)
    )


def test_held_out_accuracy_across_text_lengths(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    cases = [
        (n_words, lang)
        for n_words in [4, 10, 40, 300] * 5 + [50_000]
        for lang in SYLLABLES
    ]
    rows = [
        (None, generate_prose(1_000 + i, *case), "wrong", case[1])
        for i, case in enumerate(cases)
    ]
    confusion_matrix = to_multiset(
        model.predict(documents(spark, rows)), "source", "lang_pred"
    )
    assert sum(confusion_matrix[lang, lang] for lang in SYLLABLES) >= 0.97 * len(rows)


def test_predicts_majority_language_regardless_of_position(spark, model):
    rows = []
    for majority_lang, minority_lang in permutations(SYLLABLES, 2):
        body = generate_prose(2_000, 4_000, majority_lang)
        quoted = generate_prose(2_001, 2_000, minority_lang)
        rows += [
            (None, f"{quoted} {body}", majority_lang),
            (None, f"{body} {quoted}", majority_lang),
        ]
    assert all(
        lang == predicted
        for lang, predicted in to_multiset(
            model.predict(documents(spark, rows)), "lang", "lang_pred"
        )
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    digit_prefixed_text = "1 " * 100_000 + generate_prose(0, 300, "ru")
    rows = (
        model.predict(
            with_conflicting_columns(
                documents(spark, enumerate([*EDGE_CASE_TEXTS, digit_prefixed_text]))
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and rows[-1].lang_pred == "ru"
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, generate_prose(1))])
    assert list(
        to_multiset(fit_language_model(docs).predict(docs), "lang_pred", "score")
    ) == [("und", 0)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs = documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(3_000, 20, lang) for lang in SYLLABLES)]
        ),
    )
    for name, original in {"fitted": model, "blank": LanguageModel()}.items():
        original.save(spark, str(tmp_path / name))
        loaded = LanguageModel.load(spark, str(tmp_path / name))
        assert loaded.predict(docs).collect() == original.predict(docs).collect()


def test_sample_per_label_caps_common_labels_and_keeps_all_rare_rows(spark):
    labels = spark.range(5_000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'common') AS label"
    )
    sample = sorted(sample_per_label(labels, 40).collect())
    assert sorted((row.label, row.draw) for row in sample) == [
        *(("common", rank) for rank in range(1, 41)),
        *(("rare", rank) for rank in range(1, 8)),
    ]
    assert (
        sorted(sample_per_label(labels.union(labels).repartition(3), 40).collect())
        == sample
    )
