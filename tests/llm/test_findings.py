"""Tests for secret and PII detection: rule parity with reference regexes, and learned detection beyond the rules.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseward.llm import personal_data, queries, secret_scan
from pulseward.llm.secret_model import (
    CALIBRATION_FOLD,
    Finding,
    SecretSettings,
    recall_threshold,
    train_secret_model,
)
from pulseward.llm.spans import find_spans
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    make_edge_case_documents,
    generate_words,
    table,
)

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
PII_PARTS = [*"a_@.10+ -(é", "@b.c", "256", ".7.8", "4111111111111111", "55512"]
SECRET_PARTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABCDEFGH",
    "0123456789abcdef",
    "g",
    " ",
    "😀",
]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_personal_data(text):
    def get_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def plain_secrets(text):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_texts(row, kind):
    return [row.text[span.start : span.end] for span in row.spans if span.kind == kind]


@settings(max_examples=1000, deadline=None)
@given(
    *(
        st.lists(st.sampled_from(parts), max_size=25).map("".join)
        for parts in (PII_PARTS, SECRET_PARTS)
    )
)
def test_rules_match_reference_regexes(pii_text, secret_text):
    assert find_spans(pa.array([pii_text]), personal_data.SEED_RULES) == [
        plain_personal_data(pii_text)
    ]
    assert sorted(find_spans(pa.array([secret_text]), secret_scan.RULES)[0]) == sorted(
        plain_secrets(secret_text)
    )


def test_long_non_matching_runs_scan_in_linear_time():
    texts = pa.array(["a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 me@x.org"])
    assert [span.kind for span in find_spans(texts, personal_data.SEED_RULES)[0]] == [
        "email"
    ]
    assert find_spans(
        pa.array(["123 " * 10**5 + "4a"]), [personal_data._CANDIDATES]
    ) == [[]]


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (queries.personal_data_findings, plain_personal_data, personal_data.SEED_KINDS),
        (queries.secret_findings, plain_secrets, secret_scan.RULE_KINDS),
    ],
)
def test_sample_corpus_findings_match_reference(
    spark, sample_tables, query, plain, kinds
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }
    rows = query(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in plain(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in kinds
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(kinds)
        ] == expected


@pytest.fixture(scope="module")
def letters(spark):
    """Create documents where emails seed one context, whose usernames then bootstrap a second, unseeded context."""
    texts = [f"The account holder: person{n}@example.org wrote in." for n in range(30)]
    texts += [
        f"The account holder: user_{n}x wrote in. Signed off by user_{n}x today."
        for n in range(12)
    ]
    texts += [
        "Signed off by m_keller77 today.",
        "Then user_3x left, and called +49 30 1234 5678.",
    ]
    texts += [f"Released as version 10.{n}.2024 at last." for n in range(30)]
    texts += ["Released as version 10.0.0.1 at last."] * 50
    return make_documents(spark, texts)


def test_bootstrapping_discovers_identifiers_iteratively(letters):
    rows = personal_data.with_personal_data(letters).collect()
    identifiers = {value for row in rows for value in get_span_texts(row, "identifier")}
    assert identifiers == {f"user_{n}x" for n in range(12)} | {"m_keller77"}
    first_pass_rows = personal_data.with_personal_data(
        letters, personal_data.BootstrapSettings(max_iterations=1)
    ).collect()
    assert {
        value for row in first_pass_rows for value in get_span_texts(row, "identifier")
    } == identifiers - {"m_keller77"}


def test_redacts_seed_matches_and_bootstrapped_identifiers(letters):
    texts = dict(personal_data.redact_personal_data(letters).collect())
    assert texts[0] == "The account holder: [EMAIL] wrote in."
    assert texts[43] == "Then [IDENTIFIER] left, and called [PHONE]."
    assert texts[44] == "Released as version 10.0.2024 at last."


def test_edge_case_documents_have_no_pii(spark):
    docs_df = make_edge_case_documents(spark).withColumn("spans", F.lit(0))
    assert sorted(
        personal_data.redact_personal_data(docs_df).collect(), key=repr
    ) == sorted(docs_df.collect(), key=repr)
    rows = personal_data.with_personal_data(docs_df).collect()
    assert len(rows) == docs_df.count() and all(
        row.spans == [] and has_clashing_columns(row) for row in rows
    )


@pytest.fixture(scope="module")
def secret_model(spark):
    findings = [
        (None, "k3Jx9QmP2vLr8TzW5nYb", None, True),
        ("a ", None, "", True),
        ("a ", "12345678", " b", None),
    ]
    return secret_scan.fit_secret_model(table(spark, findings * 2, FINDINGS_SCHEMA))


def test_model_detects_secrets_missed_by_rules(spark, secret_model):
    rng = random.Random(11)
    keys = [
        "npm_" + "".join(rng.choices(string.ascii_letters + string.digits, k=size))
        for size in range(24, 124)
    ]
    negatives = [
        "2024-03-15",
        "src/main/resources/app.yaml",
        "getUserAccountName",
        "max_retry_count",
        "192.168.10.254",
    ]
    negatives += [
        "pwd = ${DB_PASS}",
        "title: Introduction",
        "internationalisation",
        "9807915762804490",
    ]
    values = [*keys, 'db_pass = "Walnut47!"', *negatives]
    docs_df = make_documents(
        spark,
        [
            " ".join([*generate_words(rng, 30), value, *generate_words(rng, 5)])
            for value in values
        ],
    )
    detections = [
        get_span_texts(row, "learned")
        for row in secret_scan.with_secrets(docs_df, secret_model).collect()
    ]
    assert sum(detected == [key] for detected, key in zip(detections, keys)) >= 98
    assert detections[len(keys) :] == [["Walnut47!"]] + [[]] * len(negatives)


def test_edge_case_documents_have_no_secrets(spark, secret_model):
    rows = secret_scan.with_secrets(
        make_edge_case_documents(spark), secret_model
    ).collect()
    assert len(rows) == make_edge_case_documents(spark).count()
    assert all(row.spans == [] and has_clashing_columns(row) for row in rows)
    assert (
        secret_scan.rule_labelled_findings(make_edge_case_documents(spark)).collect()
        == []
    )
    assert (
        secret_scan.with_secrets(make_documents(spark, []), secret_model).collect()
        == []
    )


def test_probabilities_are_calibrated_and_threshold_meets_target_recall():
    rng = random.Random(12)
    positive_rates = {"alpha=": 0.9, "beta=": 0.3, "gamma=": 0.01}
    findings = [
        Finding(rng.choice(list(positive_rates)), str(rng.getrandbits(24)), "")
        for _ in range(12_000)
    ]
    labels = np.array(
        [rng.random() < positive_rates[finding.before] for finding in findings]
    )
    model = train_secret_model(
        findings[:9000], labels[:9000], SecretSettings(min_recall=0.95, steps=100)
    )
    scores = model.probabilities(findings[9000:])
    assert (
        model.threshold < 0.5
        and (scores[labels[9000:]] >= model.threshold).mean() >= 0.93
    )
    for context, rate in positive_rates.items():
        context_mask = [finding.before == context for finding in findings[9000:]]
        assert scores[context_mask].mean() == pytest.approx(rate, abs=0.06)


def test_calibration_and_threshold_use_all_findings(spark):
    rng = random.Random(13)
    positive_rates = {"alpha=": 0.25, "beta=": 0.02}
    findings = [
        Finding(rng.choice(list(positive_rates)), str(n), "")
        for n in rng.sample(range(2**24), 20_000)
    ]
    rows = [
        (*finding, rng.random() < positive_rates[finding.before])
        for finding in findings
    ]
    options = SecretSettings(n_variations=0, steps=200)
    model = secret_scan.fit_secret_model(table(spark, rows, FINDINGS_SCHEMA), options)

    for context, rate in positive_rates.items():
        context_findings = [
            finding for finding in findings if finding.before == context
        ]
        assert model.probabilities(context_findings).mean() == pytest.approx(
            rate, abs=0.03
        )
    held_out = [
        Finding(*row[:3])
        for row in rows
        if row[3] and zlib.crc32(row[1].encode()) % CALIBRATION_FOLD == 0
    ]
    assert model.threshold == pytest.approx(
        recall_threshold(model.probabilities(held_out), options.min_recall), 1e-5
    )


def test_weights_depend_on_full_value_but_not_row_order_or_duplicates(spark):
    def fit_weights(df):
        model = secret_scan.fit_secret_model(
            df, SecretSettings(shard_size=200, n_variations=100, steps=4)
        )
        return np.concatenate(
            [layer.ravel() for layer in model.weights.values()]
        ).tolist()

    short_rows = [
        (f"entry {n} is ", f"value_{n}", " here", n % 2 == 0) for n in range(500)
    ]
    long_values = (f"{'k3Jx' * 500}{n}{'k3Jx' * 500}" for n in range(10))
    row_a, row_b, *_ = (
        ("", value, "", True)
        for value in long_values
        if zlib.crc32(value.encode()) % CALIBRATION_FOLD
    )
    expected = fit_weights(table(spark, [*short_rows, row_a], FINDINGS_SCHEMA))
    assert (
        fit_weights(
            table(
                spark, [row_a, *reversed(short_rows)] * 2, FINDINGS_SCHEMA
            ).repartition(3)
        )
        == expected
    )
    assert fit_weights(table(spark, [*short_rows, row_b], FINDINGS_SCHEMA)) != expected


def test_recall_threshold_is_zero_with_too_few_positives():
    assert recall_threshold(np.array([0.8, 0.9]), 0.95) == 0
    assert recall_threshold(np.arange(1, 100) / 100, 0.95) == 0.05
