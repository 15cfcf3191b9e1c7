"""Distributed training and calibration of the secret classifier on a findings table of any size.

Frames are hash-partitioned into shards of bounded size. In each epoch, every shard trains a model replica on all
its frames, and the replicas' weights are averaged. Sharding depends only on the findings, so the weights are
reproducible on any cluster. Tasks return only weights and aggregates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import with_row_number, materialize
from pulseward.llm.neural import Weights, sigmoid
from pulseward.llm.secret_model import (
    CALIBRATION_FOLD,
    FRAME_SIZE,
    TOO_FEW_FINDINGS,
    Finding,
    SecretModel,
    SecretSettings,
    encode_frames,
    recall_rank,
    train_epoch,
)
from pulseward.llm.texts import (
    lengths_to_offsets,
    to_binary_array,
    nondeterministic_udf,
    flatten_bytes,
    to_list_array,
)
from pulseward.session import repartition_by_keys


def train_on_findings(
    findings: DataFrame, weights: Weights, settings: SecretSettings
) -> SecretModel:
    """Fine-tune ``weights`` on a materialized DataFrame of ``before``, ``value``, ``after`` and ``label``.

    The checksum of a finding's value determines whether it is used in every epoch or held out for calibration.
    """
    is_held_out = F.crc32("value") % CALIBRATION_FOLD == 0
    counts = {
        (held_out, label): count
        for held_out, label, count in findings.groupBy(is_held_out, "label")
        .count()
        .collect()
    }
    if len(counts) < 4:
        raise ValueError(TOO_FEW_FINDINGS)
    frames = _sharded_frames(findings.filter(~is_held_out), settings.shard_size)
    for epoch in range(settings.epochs):
        weights = _run_distributed_epoch(frames, weights, epoch, settings)
    scored_df = materialize(
        _predict_logits(findings.filter(is_held_out), SecretModel(weights)), "logits"
    )
    scaling = _fit_platt_scaling(
        scored_df, n_secrets=counts[True, True], n_harmless=counts[True, False]
    )
    threshold = _secret_probability_at(
        scored_df, scaling, recall_rank(counts[True, True], settings.min_recall)
    )
    return SecretModel(weights, scaling, min(SecretModel.threshold, threshold))


def shard_column(row_hash: Column, n_shards: int) -> Column:
    """Return a ``shard`` column that maps each row's hash to one of ``n_shards`` shards."""
    return F.pmod(row_hash, F.lit(n_shards)).alias("shard")


def _to_findings(*columns: pa.Array) -> list[Finding]:
    return list(map(Finding, *(column.to_pylist() for column in columns)))


def _sharded_frames(findings: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per ``frame`` with its own ``key`` and a sample weight (``share``) that sums to 1 per finding."""

    def encode_batch(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        frames, offsets = encode_frames(_to_findings(before, value, after))
        return to_list_array(
            to_binary_array(frames.ravel(), FRAME_SIZE * np.arange(len(frames) + 1)),
            offsets,
        )

    frames_col = nondeterministic_udf(
        findings.sparkSession, encode_batch, "array<binary>"
    )(*Finding._fields)
    encoded_df = findings.select(
        "label", F.xxhash64("*").alias("key"), frames_col.alias("frames")
    )
    exploded_df = encoded_df.withColumn("share", 1 / F.size("frames")).select(
        "label", "key", "share", F.posexplode("frames")
    )
    keyed_df = exploded_df.select(
        "label",
        "share",
        F.xxhash64("key", "pos").alias("key"),
        F.col("col").alias("frame"),
    )
    frames = materialize(keyed_df, "frames")
    n_frames = frames.count()
    sharded_df = frames.select(
        "*", shard_column(F.col("key"), math.ceil(n_frames / shard_size))
    )
    return repartition_by_keys(sharded_df, "shard", n_bytes=n_frames * FRAME_SIZE)


def _run_distributed_epoch(
    frames: DataFrame, weights: Weights, epoch: int, settings: SecretSettings
) -> Weights:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        codes = flatten_bytes(shard["frame"].combine_chunks())[0].reshape(
            -1, FRAME_SIZE
        )
        local_weights = train_epoch(
            weights,
            codes,
            shard["label"].to_numpy(),
            shard["share"].to_numpy(),
            epoch,
            settings,
        )
        flat_weights = np.concatenate(
            [local_weights[name].ravel() for name in weights], dtype=float
        )
        return pa.table({"place": np.arange(len(flat_weights)), "weight": flat_weights})

    replica_weights = frames.groupBy("shard").applyInArrow(
        train_shard, "place long, weight double"
    )
    # Average as decimals for reproducibility: unlike doubles, their sum does not depend on row order.
    means = (
        replica_weights.groupBy("place")
        .agg(F.avg(F.col("weight").cast("decimal(24, 12)")).cast("double"))
        .collect()
    )
    offsets = lengths_to_offsets([layer.size for layer in weights.values()])
    layers = np.split(
        np.array([mean for _, mean in sorted(means)], np.float32), offsets[1:-1]
    )
    return {
        name: layer.reshape(weights[name].shape) for name, layer in zip(weights, layers)
    }


def _predict_logits(findings: DataFrame, model: SecretModel) -> DataFrame:
    def score_batch(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(model.logits(_to_findings(before, value, after)))

    return findings.select(
        "label",
        nondeterministic_udf(findings.sparkSession, score_batch, "double")(
            *Finding._fields
        ).alias("logit"),
    )


def _fit_platt_scaling(
    scored_df: DataFrame, n_secrets: int, n_harmless: int
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by logistic regression of the smoothed labels on the logits."""
    target = F.when(F.col("label"), 1 - 1 / (n_secrets + 2)).otherwise(
        1 / (n_harmless + 2)
    )
    calibration_df = scored_df.select(
        target.alias("label"), array_to_vector(F.array("logit")).alias("features")
    )
    model = GeneralizedLinearRegression(family="binomial").fit(calibration_df)
    return float(model.coefficients[0]), float(model.intercept)


def _secret_probability_at(
    scored_df: DataFrame, scaling: tuple[float, float], rank: int
) -> float:
    """Return the calibrated probability of the secret at the 1-based ascending ``rank``, or 0 if ``rank`` is 0."""
    if not rank:
        return 0.0
    slope, intercept = scaling
    ranked_df = with_row_number(
        scored_df.filter("label").orderBy(F.col("logit") * slope)
    )
    return float(
        sigmoid(
            slope * ranked_df.filter(F.col("row_no") == rank - 1).first().logit
            + intercept
        )
    )
