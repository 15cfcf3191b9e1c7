"""Character-level CNN that distinguishes secrets from false positives, with probability calibration.

Each finding is encoded as fixed-size frames of left context, a chunk of the value, and right context. Long values span
multiple frames. Activations are max-pooled per zone and mean-pooled over the value to produce one logit per frame.
"""

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulseward.llm.neural import Adam, Weights, init_weight_matrix, sigmoid
from pulseward.llm.texts import lengths_to_offsets

BEFORE, VALUE, AFTER = 24, 48, 8
FRAME_SIZE = BEFORE + VALUE + AFTER
ZONES = _, VALUE_ZONE, _ = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, None),
)
N_SYMBOLS = 128
EMBEDDING_SIZE = 12
FILTER_WIDTH = 5
FRAME_BATCH_SIZE = 256
# Roughly one in this many findings is held out from training for calibration.
CALIBRATION_FOLD = 4
# Learning rate multiplier for per-shard model replicas. Keeps their weights close enough to be averaged.
COPY_RATE = 0.25
TOO_FEW_FINDINGS = "too few findings of both labels to train and to calibrate"


class Finding(NamedTuple):
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretSettings:
    """Training settings: pretrain for ``steps`` on synthetic data only, then train for ``epochs`` on all findings.

    A task handles about ``shard_size`` findings or frames at a time. Each shard of findings is augmented using
    ``n_variations`` synthetic examples.
    """

    min_recall: float = 0.98
    shard_size: int = 16_000
    n_variations: int = 12_000
    filters: int = 32
    steps: int = 500
    frames_per_step: int = 64
    rate: float = 0.03
    seed: int = 0
    epochs: int = 2


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier: network weights, Platt ``scaling`` parameters and a probability threshold."""

    weights: Weights
    scaling: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the maximum logit across each finding's frames."""
        frames, offsets = encode_frames(findings)
        logits = np.empty(len(frames))
        for start in range(0, len(frames), FRAME_BATCH_SIZE):
            logits[start : start + FRAME_BATCH_SIZE] = _forward(
                self.weights, frames[start : start + FRAME_BATCH_SIZE]
            )[0]
        return np.maximum.reduceat(logits, offsets[:-1])

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return sigmoid(self.scaling[0] * self.logits(findings) + self.scaling[1])


def train_secret_model(
    findings: Sequence[Finding], is_secret: np.ndarray, settings: SecretSettings
) -> SecretModel:
    """Train a model and calibrate it on a holdout set whose values do not appear in the training set.

    The threshold is 0.5, lowered if needed to reach an expected recall of ``min_recall`` on similar unseen secrets.
    """
    if not _has_enough_findings(findings, is_secret):
        raise ValueError(TOO_FEW_FINDINGS)
    is_held_out = _holdout_mask(findings)
    frames, offsets = encode_frames(findings)
    rng = np.random.default_rng(settings.seed)
    model = SecretModel(_init_weights(rng, settings.filters))
    optimizer = Adam(model.weights, settings.rate, settings.steps)
    for batch_indices in rng.choice(
        np.flatnonzero(~is_held_out), (settings.steps, settings.frames_per_step)
    ):
        batch_frames = frames[
            rng.integers(offsets[batch_indices], offsets[batch_indices + 1])
        ]
        optimizer.step(
            _gradients(model.weights, batch_frames, is_secret[batch_indices])
        )
    held_out = [findings[index] for index in np.flatnonzero(is_held_out)]
    labels = is_secret[is_held_out]
    model = replace(model, scaling=_platt_scaling(model.logits(held_out), labels))
    threshold = recall_threshold(
        model.probabilities(held_out)[labels], settings.min_recall
    )
    return replace(model, threshold=min(model.threshold, threshold))


def pretrain_weights(
    findings: Sequence[Finding], is_secret: np.ndarray, settings: SecretSettings
) -> Weights:
    """Return weights pretrained on the findings, or random weights if there are too few findings."""
    if _has_enough_findings(findings, is_secret):
        return train_secret_model(findings, is_secret, settings).weights
    return _init_weights(np.random.default_rng(settings.seed), settings.filters)


def train_epoch(
    weights: Weights,
    frames: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    epoch: int,
    settings: SecretSettings,
) -> Weights:
    """Train a copy of the weights for one epoch. Small datasets are repeated to reach ``steps`` across all epochs."""
    order = np.random.default_rng((settings.seed, epoch)).permutation(len(frames))
    n_steps = max(
        math.ceil(len(frames) / settings.frames_per_step),
        settings.steps // settings.epochs,
    )
    weights = {name: layer.copy() for name, layer in weights.items()}
    optimizer = Adam(weights, COPY_RATE * settings.rate, n_steps)
    for batch in np.resize(order, (n_steps, settings.frames_per_step)):
        optimizer.step(
            _gradients(
                weights,
                frames[batch],
                labels[batch],
                sample_weights[batch].astype(np.float32),
            )
        )
    return weights


def recall_threshold(scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold with the expected ``recall``, given known secrets' scores, or 0 if too few."""
    rank = recall_rank(len(scores), recall)
    return float(np.sort(scores)[rank - 1]) if rank else 0.0


def recall_rank(n_secrets: int, recall: float) -> int:
    """Return the 1-based ascending rank of ``recall_threshold`` among ``n_secrets`` scores, or 0 if too few."""
    return math.floor(round((1 - recall) * (n_secrets + 1), 9))


def _holdout_mask(findings: Sequence[Finding]) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(finding.value.encode()) % CALIBRATION_FOLD == 0
            for finding in findings
        ],
        bool,
    )


def _has_enough_findings(findings: Sequence[Finding], is_secret: np.ndarray) -> bool:
    """Return whether the training and calibration sets each contain both labels."""
    return len(set(zip(_holdout_mask(findings), is_secret))) == 4


def _platt_scaling(logits: np.ndarray, is_secret: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression on the logits, using Newton's method and smoothed labels."""
    targets = np.where(
        is_secret, 1 - 1 / (is_secret.sum() + 2), 1 / ((~is_secret).sum() + 2)
    )
    features = np.column_stack((logits, np.ones(len(logits))))
    coefficients = np.zeros(2)
    for _ in range(25):
        predictions = sigmoid(features @ coefficients)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (predictions - targets))
    return float(coefficients[0]), float(coefficients[1])


def encode_frames(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return frames as rows of ASCII codes, plus per-finding offsets. A long value's last frame is end-aligned."""
    frames, counts = [], []
    for before, value, after in findings:
        starts = [*range(0, len(value) - VALUE, VALUE), max(0, len(value) - VALUE)]
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        frames += [
            left + value[start : start + VALUE].ljust(VALUE, "\0") + right
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.frombuffer("".join(frames).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, FRAME_SIZE), lengths_to_offsets(counts)


def _init_weights(rng: np.random.Generator, n_filters: int) -> Weights:
    """Initialize weights, clustering embeddings by character class because class transitions indicate randomness."""
    embeddings = init_weight_matrix(rng, N_SYMBOLS, EMBEDDING_SIZE)
    for dim, char_class in enumerate(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ):
        embeddings[list(char_class.encode()), dim] += 2
    return {
        "symbols": embeddings,
        "filters": init_weight_matrix(rng, n_filters, FILTER_WIDTH * EMBEDDING_SIZE),
        "filter_bias": np.zeros(n_filters, np.float32),
        "output": np.zeros((len(ZONES) + 1) * n_filters, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _convolution_windows(frames: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.pad(frames, ((0, 0), (FILTER_WIDTH // 2,) * 2)), FILTER_WIDTH, axis=1
    )


def _forward(weights: Weights, frames: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return per-frame logits, pooled features, activations and convolution inputs."""
    inputs = (
        weights["symbols"]
        .take(_convolution_windows(frames), axis=0)
        .reshape(frames.size, -1)
    )
    activations = np.maximum(
        inputs @ weights["filters"].T + weights["filter_bias"], 0
    ).reshape(*frames.shape, -1)
    pooled = np.hstack(
        [
            *(activations[:, zone].max(axis=1) for zone in ZONES),
            activations[:, VALUE_ZONE].mean(axis=1),
        ]
    )
    return (
        pooled @ weights["output"] + weights["output_bias"],
        pooled,
        activations,
        inputs,
    )


def _gradients(
    weights: Weights,
    frames: np.ndarray,
    is_secret: np.ndarray,
    sample_weights: np.ndarray | float = 1,
) -> Weights:
    """Compute gradients of the sample-weighted mean cross-entropy loss over the frames."""
    logits, pooled, activations, inputs = _forward(weights, frames)
    d_logits = sample_weights * (sigmoid(logits) - is_secret) / len(logits)
    *d_max, d_mean = np.split(
        np.outer(d_logits, weights["output"])[:, None], len(ZONES) + 1, axis=2
    )
    d_activations = np.zeros_like(activations)
    for zone, gradient in zip(ZONES, d_max):
        np.put_along_axis(
            d_activations[:, zone],
            activations[:, zone].argmax(axis=1, keepdims=True),
            gradient,
            axis=1,
        )
    d_activations[:, VALUE_ZONE] += d_mean / VALUE
    d_activations = (d_activations * (activations > 0)).reshape(frames.size, -1)
    symbols = _convolution_windows(frames).ravel()
    d_inputs = (d_activations @ weights["filters"]).reshape(-1, EMBEDDING_SIZE)
    return {
        "symbols": np.transpose(
            [np.bincount(symbols, component, N_SYMBOLS) for component in d_inputs.T]
        ),
        "filters": d_activations.T @ inputs,
        "filter_bias": d_activations.sum(axis=0),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }
