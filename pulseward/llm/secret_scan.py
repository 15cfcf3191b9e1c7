"""Secret detection using regex rules for known formats and a character-level CNN for all other candidates.

A candidate is a token of 8+ characters that is not a plain word, or a value of 6+ characters after ``:`` or ``=``.
The model scores each candidate in context. It is trained on manually labelled findings or, if none are available,
on findings labelled by running the rules over a corpus. Scanning takes a single pass with no shuffle.

Rule matches are always kept. Null texts produce no spans, and identical texts produce identical spans. Training
ignores findings with no value or label, and uses only synthetic examples if there are no findings.
"""

import math
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import materialize
from pulseward.llm.secret_examples import generate_examples
from pulseward.llm.secret_model import (
    AFTER,
    BEFORE,
    Finding,
    SecretModel,
    SecretSettings,
    pretrain_weights,
)
from pulseward.llm.secret_training import shard_column, train_on_findings
from pulseward.llm.spans import (
    ARROW_SPANS,
    SPANS,
    Rule,
    Span,
    coverage_fractions,
    find_spans,
    merge_spans,
)
from pulseward.llm.texts import batch_udf, sanitized_text
from pulseward.session import repartition_by_keys

LEARNED = "learned"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT, re.ASCII),
        lambda match: len(match[2]) >= 8,
        _ASSIGNMENT,
    ),
    Rule(
        "access",
        re.compile(r"AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= 16,
        "AKIA",
    ),
    Rule("hex", re.compile(r"[0-9a-f]{32,}"), bool, r"[0-9a-f]{32}"),
)
RULE_KINDS = tuple(rule.kind for rule in RULES)

_NON_WORD_PATTERN = r"[0-9+/_]|[a-z][A-Z]"
_CANDIDATES = (
    Rule(
        LEARNED,
        re.compile(r"[\w+/-][\w+/.-]{6,}[\w+/-](?:==?(?![\w+/\"']))?", re.ASCII),
        lambda match: re.search(_NON_WORD_PATTERN, match[0]),
        _NON_WORD_PATTERN,
    ),
    Rule(
        LEARNED,
        re.compile(r"""[:=] *+["']?([^\s"'`,;:=]{6,})"""),
        bool,
        "[:=]",
        group=1,
    ),
)


def rule_labelled_findings(docs: DataFrame) -> DataFrame:
    """Return candidates that can be labelled automatically, as ``before``, ``value``, ``after`` and ``is_secret``.

    Candidates fully covered by rule matches are secrets. Unmatched candidates are harmless unless they mix letters
    and digits or are assigned to a name. The rest are dropped so that unknown secrets do not become negative examples.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        labelled = map(
            _label_by_rules,
            texts.to_pylist(),
            find_spans(texts, _CANDIDATES),
            find_spans(texts, RULES),
        )
        fields = dict.fromkeys(Finding._fields, pa.string()) | {"is_secret": pa.bool_()}
        return pa.array(list(labelled), pa.list_(pa.struct(fields)))

    return_type = "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    return docs.select(
        batch_udf(docs.sparkSession, label_batch, return_type)(sanitized_text()).alias(
            "all"
        )
    ).select(F.inline("all"))


def fit_secret_model(
    findings: DataFrame, settings: SecretSettings = SecretSettings()
) -> SecretModel:
    """Train and calibrate on deduplicated, augmented findings. Expects the ``rule_labelled_findings`` schema."""
    before, value, after = (
        F.make_valid_utf8(F.col(name).cast("string")) for name in Finding._fields
    )
    label = F.col("is_secret").cast("boolean")
    valid_df = findings.filter((value != "") & label.isNotNull())
    truncated_df = valid_df.select(
        F.right(before, F.lit(BEFORE)), value, F.left(after, F.lit(AFTER)), label
    )
    labelled_df = materialize(
        truncated_df.toDF(*Finding._fields, "label").fillna("").distinct(), "labelled"
    )
    examples = labelled_df.unionByName(
        materialize(_augment_findings(labelled_df, settings), "variations")
    )
    synthetic_findings = _generate_synthetic_findings(
        [], settings.n_variations, settings.seed
    )
    is_secret = np.array([is_secret for _, is_secret in synthetic_findings], bool)
    weights = pretrain_weights(
        [finding for finding, _ in synthetic_findings], is_secret, settings
    )
    return train_on_findings(examples, weights, settings)


def with_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans``, sorted by start: rule matches plus other candidates flagged by the model (kind ``learned``)."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = find_spans(texts, _CANDIDATES)
        findings = list(
            chain.from_iterable(
                map(_findings_with_context, texts.to_pylist(), candidates)
            )
        )
        predictions = iter(model.probabilities(findings) >= model.threshold)
        spans_per_text = []
        for spans, rule_spans in zip(candidates, find_spans(texts, RULES)):
            classified = zip(
                spans,
                coverage_fractions(spans, rule_spans),
                islice(predictions, len(spans)),
            )
            model_spans = merge_spans(
                span
                for span, coverage, is_secret in classified
                if is_secret and coverage < 1
            )
            spans_per_text.append(
                sorted(rule_spans + model_spans, key=lambda span: span.start)
            )
        return pa.array(spans_per_text, ARROW_SPANS)

    return docs.withColumn(
        "spans", batch_udf(docs.sparkSession, scan_batch, SPANS)(sanitized_text())
    )


def _findings_with_context(text: str, spans: list[Span]) -> list[Finding]:
    return [
        Finding(
            text[max(0, start - BEFORE) : start],
            text[start:end],
            text[end : end + AFTER],
        )
        for _, start, end in spans
    ]


def _label_by_rules(
    text: str, candidates: list[Span], known: list[Span]
) -> list[tuple]:
    findings = zip(
        _findings_with_context(text, candidates), coverage_fractions(candidates, known)
    )
    return [
        (*finding, coverage == 1)
        for finding, coverage in findings
        if coverage == 1 or not (coverage or _is_ambiguous(finding))
    ]


def _is_ambiguous(finding: Finding) -> bool:
    has_letters_and_digits = any(map(str.isalpha, finding.value)) and any(
        map(str.isdigit, finding.value)
    )
    return has_letters_and_digits or finding.before.rstrip(" \"'").endswith((":", "="))


def _augment_findings(labelled_df: DataFrame, settings: SecretSettings) -> DataFrame:
    """Generate synthetic findings for each shard, reusing the contexts of its harmless findings."""

    def augment_shard(shard_id: pa.Table, negatives: pa.Table) -> pa.Table:
        contexts = sorted(
            zip(negatives["before"].to_pylist(), negatives["after"].to_pylist())
        )
        synthetic_findings = _generate_synthetic_findings(
            contexts,
            settings.n_variations,
            settings.seed + 1 + shard_id["shard"][0].as_py(),
        )
        fields = dict.fromkeys(Finding._fields, pa.string()) | {"label": pa.bool_()}
        rows = pa.array(
            [(*finding, label) for finding, label in synthetic_findings],
            pa.struct(fields),
        )
        return pa.Table.from_struct_array(rows)

    n_findings = labelled_df.count()
    n_shards = max(1, math.ceil(n_findings / settings.shard_size))
    negatives = labelled_df.filter(~F.col("label")).select(
        "before", "after", shard_column(F.xxhash64("*"), n_shards)
    )
    shard_ids, contexts = (
        repartition_by_keys(df, "shard", n_bytes=n_findings * (BEFORE + AFTER)).groupBy(
            "shard"
        )
        for df in (labelled_df.sparkSession.range(n_shards).toDF("shard"), negatives)
    )
    return shard_ids.cogroup(contexts).applyInArrow(augment_shard, labelled_df.schema)


def _generate_synthetic_findings(
    contexts: list[tuple[str, str]], n_examples: int, seed: int
) -> list[tuple[Finding, bool]]:
    """Scan synthetic examples for candidates, labelling those that overlap the injected secret as positive."""
    examples = generate_examples(contexts, n_examples, seed)
    labelled = []
    texts = pa.array([example.text for example in examples], pa.string())
    for (text, secret), candidates in zip(examples, find_spans(texts, _CANDIDATES)):
        secret_spans = (
            [Span(LEARNED, text.index(secret), text.index(secret) + len(secret))]
            if secret
            else []
        )
        labelled += zip(
            _findings_with_context(text, candidates),
            map(bool, coverage_fractions(candidates, secret_spans)),
        )
    return labelled
