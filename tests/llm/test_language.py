"""Test language identification on synthetic languages: held-out accuracy, calibration, sparsity and edge cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clickmart.llm import language, queries
from clickmart.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.rows import make_df


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a heavily imbalanced training set that includes rows with no usable text or label."""
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(1, 40), lang), lang)
        for lang in ["ka"] * 900 + ["ör", "ле"] * 30
    ]
    return make_df(
        spark,
        [*rows, *rows[:50], (None, "xx"), ("123", "xx"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(sample_rows=90))


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    rng = random.Random(2)
    true_labels = list(SYLLABLES) * 100
    predictions = identify_languages(
        documents(
            spark,
            [(n, generate_text(rng, 6, lang)) for n, lang in enumerate(true_labels)],
        ),
        model,
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), enumerate(true_labels))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 2_000, 'ka')} {generate_text(rng, 160_000, 'ör')}"
    rows = [
        (0, None),
        (1, ""),
        (2, " 12 ²_\n"),
        (3, long_text),
        *[(None, "KAKINA MITO KUNI")] * 2,
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS score")
    predictions = identify_languages(docs, model)
    expected = [
        *((n, "und", 0) for n in range(3)),
        (3, "ör", 1),
        (None, "ka", 1),
        (None, "ka", 1),
    ]
    assert_rows_equal(
        predictions.selectExpr("doc_id", "lang_pred", "ceil(score)"), expected
    )
    assert_columns_preserved(predictions)
    assert_rows_equal(
        filter_by_language(docs, model, languages=["ka"]),
        collect_rows(docs.filter("doc_id IS NULL")),
    )
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_rejects_text_in_unknown_language(spark, model):
    assert filter_by_language(documents(spark, [(0, "言語の識別")]), model).isEmpty()


def test_model_is_independent_of_row_order(labelled, model):
    refitted_model = fit_language_model(
        labelled.repartition(5), TrainingConfig(sample_rows=90)
    )
    assert (
        np.array_equal(refitted_model.weights, model.weights)
        and refitted_model.temperature == model.temperature
    )


def test_idf_uses_all_labelled_rows_not_just_the_sample(labelled, model):
    texts = [text for text, lang in collect_rows(labelled) if lang in SYLLABLES]
    doc_frequencies = Counter(
        bucket
        for text in texts
        for bucket in language.count_ngrams(text).buckets.tolist()
    )
    counts = np.array([doc_frequencies[bucket] for bucket in range(len(model.idf))])
    assert len(texts) == 1010
    assert np.allclose(model.idf, np.log(1011 / (1 + counts)) + 1)


def test_stronger_l1_penalty_gives_sparser_model(labelled, model):
    assert (
        1
        < len(
            fit_language_model(labelled, TrainingConfig(sample_rows=90, l1=0.2)).weights
        )
        < len(model.weights) / 2
    )


def test_empty_training_set_warns_and_keeps_all_texts_with_words(spark, labelled):
    with pytest.warns(UserWarning, match="No labelled text"):
        empty_model = fit_language_model(labelled.limit(0))
    assert empty_model.predict("kakina") == ("und", 0.0)
    assert_rows_equal(
        filter_by_language(
            documents(spark, [(0, "kakina"), (1, "")]), empty_model
        ).select("doc_id"),
        [(0,)],
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=2, size=(5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(4), 300)
    unchunked_counts = language.count_ngrams(text)
    monkeypatch.setattr(language, "_STRETCH_CHARS", 97)
    assert np.array_equal(language.count_ngrams(text), unchunked_counts)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    predictions = queries.document_languages(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    accuracy, mean_score = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy >= 0.98 and mean_score == pytest.approx(accuracy, abs=0.03)
