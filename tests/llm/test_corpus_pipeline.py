"""End-to-end tests of the pipeline stages on the sample corpus plus edge-case rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulseward.llm.frames import materialize
from pulseward.llm.mixing import WORD
from pulseward.llm.queries import read_table
from tests.llm.corpus import make_edge_case_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    """Return the pipeline input and each stage's output as Arrow tables, keyed by name."""
    docs_df = with_conflicting_columns(read_table(spark, sample_tables, "documents"))
    docs_df = docs_df.unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    docs_df = materialize(
        docs_df.withColumns(
            {name: F.lit(name) for name in ("score", "epoch", "tokens", "spans")}
        ),
        "input",
    )
    stage_outputs = {"input": docs_df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_tables), name)
        stage_outputs[name] = docs_df.toArrow()
    return stage_outputs


def get_texts(result):
    return [text or "" for text in result["text"].to_pylist()]


def test_intermediate_stages_preserve_schema_and_extra_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].schema == results["input"].schema
        assert all(
            set(results[name][column].to_pylist()) == {column}
            for column in results[name].column_names[5:]
        )


def test_filters_toxic_documents_and_retains_clean_ones(spark, sample_tables, results):
    retained_ids = set(results["toxicity"]["doc_id"].to_pylist())
    counts = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in read_table(spark, sample_tables, "labels").collect()
    )
    assert (
        counts[1, False] > 2 * counts[1, True]
        and counts[0, True] > 50 * counts[0, False]
    )


def test_removes_duplicates(results):
    before = get_texts(results["toxicity"])
    after = get_texts(results["near_duplicates"])
    assert len(set(after)) == len(after) and 0.9 * len(set(before)) < len(after) < len(
        set(before)
    )


def test_redacts_emails_and_preserves_texts_without_pii(results):
    before = get_texts(results["near_duplicates"])
    after = get_texts(results["personal_data"])
    assert len(before) == len(after)
    assert (
        sum("@" in text for text in before)
        == sum("[EMAIL]" in text for text in after)
        > 0
    )
    assert {text for text in before if not re.search("[0-9@]", text)} <= set(after)
    assert [
        count or 0 for count in results["personal_data"]["n_chars"].to_pylist()
    ] == list(map(len, after))


def test_mix_preserves_word_count_and_is_fully_tokenized(results):
    before, after = (
        len(re.findall(WORD, " ".join(get_texts(results[name]))))
        for name in ("personal_data", "mix")
    )
    assert after == pytest.approx(before, abs=11)
    assert Counter(results["tokens"]["doc_id"].to_pylist()) == Counter(
        results["mix"]["doc_id"].to_pylist()
    )
    assert all(results["tokens"]["decodes_back"].to_pylist())


def test_pipeline_handles_empty_corpus(spark, sample_tables, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
