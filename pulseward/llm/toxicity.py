"""Toxicity scoring using a bidirectional GRU with attention pooling.

The network processes overlapping windows of words. Each word is represented by its own embedding and by the mean
embedding of its character n-grams, which generalises to unseen spellings. Attention pools a window's hidden states
into a score. A document's score is the maximum over its windows, so a toxic passage is not diluted by a long text.

Labels are document-level, so training alternates between selecting each document's most toxic window and training
on those windows. Scoring is a single pass with no shuffle. Null texts and texts without words score 0. If the
training set lacks one of the two classes, all other texts score the fraction of toxic examples, or 0 if there are
none. Rows missing an id, text or label are excluded from training, and a document with several labels counts as
toxic if any of them is toxic.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm import neural
from pulseward.llm.neural import Weights, Windows
from pulseward.llm.sampling import SampleLimits, sample_texts
from pulseward.llm.texts import (
    batch_udf,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    split_words,
    expand_run_indices,
    sanitized_text,
)

THRESHOLD = 0.5
WINDOW_WORDS, WINDOW_STRIDE = 40, 32
GRAM_BYTES = (4, 6)
WORD_BATCH_SIZE = 2**14
# Words and n-grams are hashed into separate embedding tables of 2**SLOT_BITS rows each.
SLOT_BITS = 19
EMBEDDING_SIZE = 4
EVIDENCE_FOLDS = 5
# A word or n-gram's association with toxic texts counts as evidence only beyond this many standard errors.
EVIDENCE_Z_SCORE = 3.0
EVIDENCE_SCALE = 8.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. Each of the ``passes`` reselects the most toxic windows and runs ``steps`` updates on them."""

    sample: SampleLimits = SampleLimits()
    units: int = 8
    passes: int = 3
    steps: int = 70
    texts_per_label: int = 24
    rate: float = 0.03
    weight_decay: float = 0.5
    embedding_rate: float = 0.05
    seed: int = 0


class _EncodedTexts:
    """Texts tokenised and hashed for the network. An extra token at the end of the vocabulary pads the windows."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts, string.punctuation.encode())
        self.windows = Windows.covering(self.words.bounds, WINDOW_WORDS, WINDOW_STRIDE)
        self.padding = len(self.words.vocabulary)
        self.word_slots = _hash_to_slots(
            np.append(self.words.vocabulary_hashes(), np.uint64(0))
        )
        delimited = pc.binary_join_element_wise(
            "<", pa.concat_arrays([self.words.vocabulary, pa.array([""])]), ">", ""
        )
        chunks = (
            delimited[start : start + WORD_BATCH_SIZE]
            for start in range(0, len(delimited), WORD_BATCH_SIZE)
        )
        self.gram_slots, counts = map(
            np.concatenate, zip(*map(_character_ngrams, chunks))
        )
        self.gram_bounds = lengths_to_offsets(counts)

    def read(self, window_idx: np.ndarray | slice) -> np.ndarray:
        return self.windows.read(self.words.codes, window_idx, self.padding)

    def embed_all(self, tables: Weights) -> np.ndarray:
        """Return the input embedding of every word in the vocabulary."""
        return _embed(
            tables, self.word_slots, self.gram_slots, np.diff(self.gram_bounds)
        )

    def slots_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word slots, flattened n-gram slots and n-gram counts of the given words."""
        counts = self.gram_bounds[codes + 1] - self.gram_bounds[codes]
        word_idx, positions = expand_run_indices(counts)
        return (
            self.word_slots[codes],
            self.gram_slots[self.gram_bounds[codes][word_idx] + positions],
            counts,
        )

    def per_window(self, score_fn: Callable[[slice], np.ndarray]) -> np.ndarray:
        return np.concatenate([np.empty(0), *map(score_fn, self.windows.portions())])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, or a ``constant`` fallback score when ``weights`` is None."""

    weights: Weights | None
    constant: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows."""
        batch = _EncodedTexts(texts)
        scores = self.constant
        if self.weights is not None:
            inputs = batch.embed_all(self.weights)
            logits = batch.per_window(
                lambda idx: _forward(self.weights, inputs.take(batch.read(idx), 0))[0]
            )
            scores = neural.sigmoid(
                np.maximum.reduceat(logits, batch.windows.bounds[:-1])
            )
        return np.where(np.diff(batch.words.bounds) > 0, scores, 0.0)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sample = sample_texts(
        docs,
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label")),
        settings.sample,
    )
    prevalence = valid_labels.agg(F.avg("toxic")).first()[0]
    return train_toxicity_model(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy() == 1,
        prevalence,
        settings,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a column with each text's toxicity score, from 0 to 1."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    constant = model.constant

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(weights.value, constant).scores(texts))

    return docs.withColumn(
        column, batch_udf(docs.sparkSession, score, "double")(sanitized_text())
    )


def train_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, prevalence: float, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on mini-batches of the most toxic windows of equally many toxic and clean texts, plus random clean windows.

    The output bias is then adjusted for a corpus in which the fraction of toxic texts is ``prevalence``.
    """
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None, float(is_toxic.any()))
    rng = np.random.default_rng(settings.seed)
    size = settings.texts_per_label
    batch = _EncodedTexts(texts)
    weights = _first_weights(rng, settings.units)
    pa.default_memory_pool().release_unused()
    evidence = _Evidence(batch, is_toxic)
    offsets = batch.windows.bounds
    optimiser = neural.Adam(
        weights, settings.rate, settings.passes * settings.steps, settings.weight_decay
    )
    for pass_idx in range(settings.passes):
        top_windows = _most_toxic_windows(
            batch, evidence, weights if pass_idx else None
        )
        for _ in range(settings.steps):
            toxic, clean = (
                rng.choice(np.flatnonzero(is_toxic == label), size)
                for label in (True, False)
            )
            window_idx = np.concatenate(
                (
                    top_windows[toxic],
                    top_windows[clean],
                    rng.integers(offsets[clean], offsets[clean + 1]),
                )
            )
            codes, inverse = np.unique(batch.read(window_idx), return_inverse=True)
            slots = batch.slots_of(codes)
            inputs = evidence.added_to(_embed(weights, *slots)[inverse], window_idx)
            gradients, d_inputs = _compute_gradients(
                weights, inputs, np.arange(len(window_idx)) < size
            )
            optimiser.step(gradients)
            d_words = np.transpose(
                [
                    np.bincount(inverse.ravel(), grad)
                    for grad in d_inputs.reshape(inverse.size, -1).T
                ]
            )
            _update_embeddings(weights, *slots, -settings.embedding_rate * d_words)
    for name, table in evidence.tables.items():
        weights[name][:, :1] += table
    weights["output_bias"] += np.log(prevalence / (1 - prevalence))
    return ToxicityModel(weights)


class _Evidence:
    """Target encoding of each word and n-gram's association with toxic texts, added to its first embedding component.

    Without this initialisation, the network would overfit a few hundred labels. During training, each text gets
    only out-of-fold evidence, so the network learns how reliable the evidence is on unseen texts.
    """

    def __init__(self, batch: _EncodedTexts, is_toxic: np.ndarray) -> None:
        text_idx, codes = _distinct_occurrences(batch)
        folds = np.argsort(np.argsort(is_toxic, kind="stable")) % EVIDENCE_FOLDS
        train_masks = (folds[text_idx] != fold for fold in range(EVIDENCE_FOLDS))
        self.tables = _evidence_tables(batch, codes, is_toxic[text_idx])
        self._by_fold = np.array(
            [
                batch.embed_all(
                    _evidence_tables(batch, codes[mask], is_toxic[text_idx[mask]])
                )
                for mask in train_masks
            ]
        )
        self._batch = batch
        self._window_folds = np.repeat(folds, np.diff(batch.windows.bounds))

    def of(self, window_idx: np.ndarray | slice) -> np.ndarray:
        return self._by_fold[
            self._window_folds[window_idx], self._batch.read(window_idx)
        ]

    def added_to(
        self, inputs: np.ndarray, window_idx: np.ndarray | slice
    ) -> np.ndarray:
        inputs[:, :, ::EMBEDDING_SIZE] += self.of(window_idx)
        return inputs


def _distinct_occurrences(batch: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, word code) pairs. Words are deduplicated by trigram, so copied text counts once."""
    codes = batch.words.codes
    vocab_size = np.int64(batch.padding + 1)
    is_first = np.zeros(len(codes), bool)
    is_first[
        np.unique(
            (np.roll(codes, 1) * vocab_size + codes) * vocab_size + np.roll(codes, -1),
            True,
        )[1]
    ] = True
    by_text = [
        np.unique(codes[start:end][is_first[start:end]])
        for start, end in pairwise(batch.words.bounds)
    ]
    return np.repeat(
        np.arange(len(by_text), dtype=np.int32), list(map(len, by_text))
    ), np.concatenate(by_text)


def _evidence_tables(
    batch: _EncodedTexts, codes: np.ndarray, toxic_mask: np.ndarray
) -> Weights:
    counts = [
        np.bincount(codes, mask, batch.padding + 1) for mask in (toxic_mask, None)
    ]
    gram_counts = (np.repeat(count, np.diff(batch.gram_bounds)) for count in counts)
    return {
        "words": _wilson_evidence(
            *(np.bincount(batch.word_slots, count, 2**SLOT_BITS) for count in counts)
        ),
        "grams": _wilson_evidence(
            *(
                np.bincount(batch.gram_slots, count, 2**SLOT_BITS)
                for count in gram_counts
            )
        ),
    }


def _wilson_evidence(n_toxic: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    """Score each slot by how far the Wilson lower bound of its toxic rate exceeds the base rate over all slots."""
    z = EVIDENCE_Z_SCORE
    base_rate = (n_toxic.sum() + 1) / (n_total.sum() + 2)
    margin = z * np.sqrt(
        n_toxic * (n_total - n_toxic) / np.maximum(n_total, 1) + z * z / 4
    )
    excess = np.maximum(
        (n_toxic + z * z / 2 - margin) / (n_total + z * z) - base_rate, 0
    )
    return (EVIDENCE_SCALE * excess / (1 - base_rate)).astype(np.float32)[:, None]


def _most_toxic_windows(
    batch: _EncodedTexts, evidence: _Evidence, weights: Weights | None
) -> np.ndarray:
    """Return each text's top window index, scored by the network, or by the evidence if ``weights`` is None."""
    if weights is None:
        scores = batch.per_window(
            lambda idx: np.square(evidence.of(idx)).sum(axis=(0, 2))
        )
    else:
        embeddings = batch.embed_all(weights)
        scores = batch.per_window(
            lambda idx: _forward(
                weights, evidence.added_to(embeddings.take(batch.read(idx), 0), idx)
            )[0]
        )
    text_idx, _ = expand_run_indices(np.diff(batch.windows.bounds))
    return np.lexsort((-scores, text_idx))[batch.windows.bounds[:-1]]


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).astype(np.int32)


def _character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of each word's byte n-grams, truncated at the end of the word, and the count per word."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - min(GRAM_BYTES) + 1, 1)
    word_idx, positions = expand_run_indices(counts)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    packed = uint64_view[offsets[word_idx] + positions]
    remaining = lengths[word_idx] - positions
    slots = [
        _hash_to_slots(
            mix64(packed << (64 - 8 * np.minimum(remaining, size)).astype(np.uint8))
        )
        for size in GRAM_BYTES
    ]
    return np.column_stack(slots).ravel(), counts * len(GRAM_BYTES)


def _embed(
    tables: Weights, word_slots: np.ndarray, gram_slots: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    gram_embeddings = np.add.reduceat(
        tables["grams"].take(gram_slots, axis=0), lengths_to_offsets(counts)[:-1]
    )
    gram_embeddings /= counts[:, None]
    return np.hstack((tables["words"].take(word_slots, axis=0), gram_embeddings))


def _update_embeddings(
    tables: Weights,
    word_slots: np.ndarray,
    gram_slots: np.ndarray,
    counts: np.ndarray,
    deltas: np.ndarray,
) -> None:
    """Apply a plain SGD step, which unlike Adam leaves the embeddings of rare words nearly unchanged."""
    word_deltas, gram_deltas = np.hsplit(deltas, 2)
    np.add.at(tables["words"], word_slots, word_deltas.astype(np.float32))
    np.add.at(
        tables["grams"],
        gram_slots,
        np.repeat((gram_deltas / counts[:, None]).astype(np.float32), counts, axis=0),
    )


def _first_weights(rng: np.random.Generator, units: int) -> Weights:
    return {
        **{
            name: np.zeros((2**SLOT_BITS, EMBEDDING_SIZE), np.float32)
            for name in ("words", "grams")
        },
        **neural.init_gru_weights(rng, 2 * EMBEDDING_SIZE, units),
        **{
            name: neural.init_weight_matrix(rng, 2 * units)
            for name in ("attention", "output")
        },
        "output_bias": np.zeros(1, np.float32),
    }


def _forward(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, ...]:
    """Return each window's logit, followed by the per-token attention weights, logits and hidden states."""
    states = neural.run_gru(weights, inputs, tape)
    attention = neural.softmax(weights["attention"] @ states, axis=0)
    token_logits = weights["output"] @ states
    return (
        (attention * token_logits).sum(axis=0) + weights["output_bias"],
        attention,
        token_logits,
        states,
    )


def _compute_gradients(
    weights: Weights, inputs: np.ndarray, is_toxic: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return gradients of the mean window cross-entropy with respect to the non-embedding weights and the inputs."""
    tape = []
    logits, attention, token_logits, states = _forward(weights, inputs, tape)
    d_logits = (neural.sigmoid(logits) - is_toxic) / len(logits)
    d_token_logits = attention * d_logits
    d_heads = {
        "output": d_token_logits[:, None],
        "attention": (
            d_token_logits * (token_logits - logits + weights["output_bias"])
        )[:, None],
    }
    d_states = sum(
        weights[name][:, None] * gradient for name, gradient in d_heads.items()
    )
    gradients, d_inputs = neural.gru_gradients(weights, inputs, tape, d_states)
    gradients |= {
        name: (gradient * states).sum(axis=(0, 2)) for name, gradient in d_heads.items()
    }
    return gradients | {"output_bias": d_logits.sum(keepdims=True)}, d_inputs
