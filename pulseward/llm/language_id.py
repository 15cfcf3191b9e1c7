"""Language identification with a byte-level bidirectional GRU.

The network reads lowercased UTF-8 text in windows and predicts language probabilities for every byte. Document
probabilities are the mean over all bytes, so for multilingual texts they represent each language's proportion. The
model is trained by backpropagation through time on a bounded sample. Inference takes one pass with no shuffle.

Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the training set is
empty. Rows missing an id, text or language are excluded from training. Ties go to the language that sorts first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.neural import (
    Adam,
    Weights,
    Windows,
    gru_gradients,
    init_gru_weights,
    init_weight_matrix,
    run_gru,
    softmax,
)
from pulseward.llm.sampling import SampleLimits, sample_texts
from pulseward.llm.texts import batch_udf, flatten_bytes, to_list_array, sanitized_text

UNDETERMINED = "und"
WINDOW_BYTES = 64
PADDING = 256


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. The defaults suit a handful of languages; increase ``units`` and ``steps`` for many more."""

    sample: SampleLimits = SampleLimits(rows=4000, total_bytes=2**23)
    units: int = 8
    steps: int = 200
    windows_per_step: int = 96
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language labels, in output order."""

    languages: tuple[str, ...]
    weights: Weights

    def label_positions(self, text: str) -> list[str]:
        """Predict the language of each byte of the lowercased text."""
        data, offsets = flatten_bytes(pc.utf8_lower(pa.array([text])))
        tokens = Windows.covering(offsets, WINDOW_BYTES, WINDOW_BYTES).read(
            data, slice(None), PADDING
        )
        predictions = (
            _forward_pass(self.weights, tokens)[0].argmax(axis=1).T.ravel()[: len(data)]
        )
        return [self.languages[index] for index in predictions]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, averaged over its bytes. Empty texts get all zeros."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        windows = Windows.covering(offsets, WINDOW_BYTES, WINDOW_BYTES)
        window_sums = np.empty((len(windows.starts), len(self.languages)))
        for batch in windows.portions():
            window_sums[batch] = (
                _forward_pass(self.weights, windows.read(data, batch, PADDING))[0]
                .sum(axis=0)
                .T
            )
        text_sums = np.add.reduceat(window_sums, windows.bounds[:-1])
        return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 1)


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from text, using a sample roughly balanced across languages."""
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_texts(docs, labels, settings.sample)
    return train_language_model(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), settings
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_shares`` (a language-to-probability map), ``lang_pred`` (the most likely language) and its ``score``."""

    def predict_proba(texts: pa.Array) -> pa.Array:
        return to_list_array(
            model.probabilities(texts).ravel(),
            np.arange(len(texts) + 1) * len(model.languages),
        )

    languages = F.lit(list(model.languages))
    probabilities = F.col("lang_shares")
    has_letter = sanitized_text().rlike(r"\p{L}")
    max_probability = F.array_max(probabilities)
    prediction = F.element_at(
        languages, F.array_position(probabilities, max_probability).cast("int")
    )
    output_cols = {
        "lang_shares": F.map_from_arrays(languages, probabilities),
        "lang_pred": F.when(has_letter, prediction).otherwise(UNDETERMINED),
        "score": F.when(
            has_letter & (prediction != UNDETERMINED), max_probability
        ).otherwise(0.0),
    }
    scored = docs.withColumn(
        "lang_shares",
        batch_udf(docs.sparkSession, predict_proba, "array<double>")(sanitized_text()),
    )
    return scored.withColumns(output_cols)


def train_language_model(
    texts: pa.Array, labels: list[str], settings: LanguageSettings
) -> LanguageModel:
    """Train the network to predict a text's language at every byte, using class-balanced sampling of the texts."""
    languages, class_ids, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    languages = tuple(languages.tolist()) or (UNDETERMINED,)
    rng = np.random.default_rng(settings.seed)
    units = settings.units
    weights = init_gru_weights(rng, units, units) | {
        "bytes": init_weight_matrix(rng, PADDING + 1, units),
        "output": init_weight_matrix(rng, len(languages), 2 * units),
        "output_bias": np.zeros((len(languages), 1), np.float32),
    }
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    windows = Windows.covering(offsets, WINDOW_BYTES, WINDOW_BYTES // 4)
    optimiser = Adam(weights, settings.rate, settings.steps)
    for _ in range(settings.steps if len(languages) > 1 else 0):
        text_idx = rng.choice(
            len(labels),
            settings.windows_per_step,
            p=1 / class_counts[class_ids] / len(languages),
        )
        tokens = windows.read(
            data,
            rng.integers(windows.bounds[text_idx], windows.bounds[text_idx + 1]),
            PADDING,
        )
        optimiser.step(_gradients(weights, tokens, class_ids[text_idx]))
    return LanguageModel(languages, weights)


def _forward_pass(
    weights: Weights, tokens: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return probabilities of shape (position, language, window), with padding masked to 0, and the hidden states."""
    hidden_states = run_gru(weights, weights["bytes"].take(tokens, axis=0), tape)
    probabilities = softmax(
        weights["output"] @ hidden_states + weights["output_bias"], axis=1
    )
    return probabilities * (tokens != PADDING)[:, None], hidden_states


def _gradients(weights: Weights, tokens: np.ndarray, class_ids: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over all non-padding bytes."""
    tape, valid_mask = [], tokens != PADDING
    d_logits, hidden_states = _forward_pass(weights, tokens, tape)
    d_logits[:, class_ids, np.arange(len(class_ids))] -= valid_mask
    d_logits /= np.count_nonzero(valid_mask)
    gradients, d_inputs = gru_gradients(
        weights, weights["bytes"][tokens], tape, weights["output"].T @ d_logits
    )
    d_embeddings = [
        np.bincount(tokens.ravel(), feature, PADDING + 1)
        for feature in d_inputs.reshape(tokens.size, -1).T
    ]
    return gradients | {
        "bytes": np.transpose(d_embeddings),
        "output": (d_logits @ hidden_states.mT).sum(axis=0),
        "output_bias": d_logits.sum(axis=(0, 2))[:, None],
    }
