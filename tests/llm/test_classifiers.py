"""Tests for the recurrent classifiers: finite-difference gradient checks and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseward.llm import language_id, queries, secret_model, toxicity
from pulseward.llm.neural import Windows
from pulseward.llm.sampling import SampleLimits, balanced_sample, sample_texts
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    get_executed_plan,
    has_clashing_columns,
    make_edge_case_documents,
    generate_words,
    table,
)

# Two of the synthetic languages use the same letters, with each syllable reversed.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": tuple(syllable[::-1] for syllable in SYLLABLES),
    "cc": ("да", "не", "ро", "ми"),
}
INSULTS = ("grubface", "snotwit", "dungbrain")


def assert_gradients(weights, gradients, loss_fn):
    """Check the gradient of each weight array against a central difference in a random direction."""
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + sign * step}) for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def random_like(weights):
    rng = np.random.default_rng(1)
    return {
        name: rng.standard_normal(values.shape) / 3 for name, values in weights.items()
    }


def cross_entropy(logits, labels):
    return np.logaddexp(0, np.where(labels, -logits, logits)).mean()


def test_language_gradients():
    zero_step_settings = language_id.LanguageSettings(steps=0)
    untrained_model = language_id.train_language_model(
        pa.array(["a", "b"]), ["a", "b"], zero_step_settings
    )
    weights = random_like(untrained_model.weights)
    labels = np.array([0, 1, 1])
    symbols = np.random.default_rng(2).integers(0, 256, (9, 3))
    symbols[6:, 0] = language_id.PADDING

    def compute_loss(weights):
        true_class_probs = language_id._forward_pass(weights, symbols)[0][
            :, labels, np.arange(3)
        ]
        return -np.log(true_class_probs[symbols != language_id.PADDING]).mean()

    assert_gradients(
        weights, language_id._gradients(weights, symbols, labels), compute_loss
    )


def test_toxicity_gradients():
    weights = random_like(
        toxicity._first_weights(np.random.default_rng(0), 5)
        | {"inputs": np.zeros((7, 3, 8))}
    )
    labels = np.array([True, False, True])
    gradients, d_inputs = toxicity._compute_gradients(
        weights, weights["inputs"], labels
    )
    gradients["inputs"] = d_inputs
    assert_gradients(
        weights,
        gradients,
        lambda w: cross_entropy(toxicity._forward(w, w["inputs"])[0], labels),
    )


def test_secret_gradients():
    weights = random_like(secret_model._init_weights(np.random.default_rng(0), 6))
    labels = np.array([True, False])
    inputs = np.random.default_rng(3).integers(0, 128, (2, 80))
    gradients = secret_model._gradients(weights, inputs, labels)
    assert_gradients(
        weights,
        gradients,
        lambda w: cross_entropy(secret_model._forward(w, inputs)[0], labels),
    )


@pytest.mark.parametrize("length", [0, 1, 5, 6, 8, 9, 23])
def test_windows_cover_sequence_without_crossing_boundaries(length):
    windows = Windows.covering(np.array([0, length, length + 4]), 5, 3)
    covered_positions = windows.read(
        np.arange(length + 4), slice(0, windows.bounds[1]), -1
    )
    assert set(covered_positions.ravel()) - {-1} == set(range(length))


def test_sampling_respects_limits_and_preserves_rare_labels(spark):
    docs_df = make_documents(spark, [f"text {i:05}" for i in range(3000)] + ["x" * 500])
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 100 == 0).alias("label"))
    sample = sample_texts(
        docs_df, labels_df, SampleLimits(rows=200, total_bytes=1000, text_bytes=100)
    )
    assert sample.num_rows == 100 and sample["label"].to_pylist().count(True) == 30


def test_sampling_does_not_shuffle_by_label(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(3000).withColumn("label", F.col("id") % 100 == 0)
    assert "hashpartitioning(label" not in get_executed_plan(balanced_sample(df, 200))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(4)
    rows = [
        (i, " ".join(generate_words(rng, 60, LANGUAGES[lang])), lang)
        for i, lang in enumerate(list(LANGUAGES) * 20)
    ]
    rows += [
        (100, None, "dd"),
        (101, "no language", None),
        (None, "no id", "ee"),
        rows[0],
    ]
    return language_id.fit_language_model(
        table(spark, rows, "doc_id long, text string, lang string")
    )


def test_labels_each_position_and_predicts_dominant_language(spark, language_model):
    rng = random.Random(5)
    aa_text, bb_text = (
        " ".join(generate_words(rng, count, LANGUAGES[lang]))
        for lang, count in (("aa", 2000), ("bb", 6000))
    )
    labels = language_model.label_positions(aa_text + bb_text)
    assert language_model.languages == tuple(LANGUAGES)
    assert labels[: len(aa_text)].count("aa") + labels[len(aa_text) :].count(
        "bb"
    ) > 0.98 * len(labels)
    row = language_id.with_language(
        make_documents(spark, [aa_text + bb_text]), language_model
    ).first()
    assert (row.lang_pred, row.score) == ("bb", row.lang_shares["bb"])
    assert row.lang_shares == pytest.approx({"aa": 0.25, "bb": 0.75, "cc": 0}, abs=0.04)


def test_texts_without_letters_have_undetermined_language(spark, language_model):
    rows = language_id.with_language(
        make_edge_case_documents(spark).withColumn("score", F.lit("old")),
        language_model,
    ).collect()
    assert len(rows) == make_edge_case_documents(spark).count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert has_clashing_columns(row)


def test_models_fitted_on_empty_input_return_defaults(spark):
    empty_df = table(spark, [], "doc_id long, text string, lang string, toxic int")
    lang_model = language_id.fit_language_model(empty_df)
    tox_model = toxicity.fit_toxicity_model(empty_df, empty_df)
    row = language_id.with_language(
        make_documents(spark, ["words"]), lang_model
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        toxicity.with_toxicity(make_documents(spark, ["words"]), tox_model)
        .first()
        .score
        == 0
    )
    assert language_id.with_language(empty_df, lang_model).collect() == []
    assert toxicity.with_toxicity(empty_df, tox_model).collect() == []


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    predictions_df = queries.document_languages(spark, sample_tables).join(
        docs_df, "doc_id"
    )
    rows = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert len(rows) > 300 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.99 * len(rows)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, texts = random.Random(6), []
    for doc_id in range(400):
        words = generate_words(rng, rng.randint(5, 200))
        for insult in rng.choices(INSULTS, k=2 * (doc_id % 4 == 0)):
            words.insert(rng.randint(0, len(words)), insult)
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = make_documents(spark, [*texts, None, "?"])
    return toxicity.fit_toxicity_model(
        docs_df, table(spark, labels, "doc_id long, toxic int")
    )


def test_detects_toxic_passage_anywhere_in_long_text(toxicity_model):
    words = generate_words(random.Random(7), 20_000)
    texts = [
        " ".join([*words[:pos], "GRUBFACE,", "snotwit!", *words[pos:]])
        for pos in (0, 31, 39, 9_999, 20_000)
    ]
    scores = toxicity_model.scores(pa.array([" ".join(words), *texts]))
    assert (scores >= toxicity.THRESHOLD).tolist() == [False] + [True] * 5


def test_edge_case_documents_are_not_toxic(spark, toxicity_model):
    rows = toxicity.with_toxicity(
        make_edge_case_documents(spark), toxicity_model
    ).collect()
    assert len(rows) == make_edge_case_documents(spark).count()
    assert all(
        0 <= row.score < toxicity.THRESHOLD and has_clashing_columns(row)
        for row in rows
    )
    assert [row.score for row in rows if not (row.text or "").strip()] == [0, 0, 0]


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    predictions_df = queries.toxicity_scores(spark, sample_tables).join(
        labels_df, "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85
    assert sum(row.predicted == row.toxic for row in rows) >= 0.9 * len(rows)
