"""Tests for source mixing against reference targets and cutoffs computed in pure Python."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pulseward.llm import queries
from pulseward.llm.mixing import (
    WORD,
    MixSettings,
    mix_documents,
    plan_mix,
    cyclic_source_weights,
)
from tests.llm.corpus import (
    get_executed_plan,
    has_clashing_columns,
    generate_words,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {
    "B": 1.0,
    "a": 2.0,
    "empty": 3.0,
    "hot": 1.0,
    "tiny": 2.0,
    "é": 3.0,
    None: 1.0,
}


def reference_targets(sizes, weights):
    capped, total = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if rate * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= newly_capped


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["a", "B", "é", None] * 40 + ["tiny"] * 2
    rows = [
        (i, " \n".join(generate_words(rng, rng.randint(1, 60))), source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, "empty"),
        (901, " ", "a"),
        (None, "no id here", "a"),
        (902, "long " * 4000, "hot"),
    ]
    return with_conflicting_columns(table(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def weights(spark):
    return table(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights).collect()


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    assert dict(cyclic_source_weights(docs).collect()) == WEIGHTS


def test_each_source_fills_its_budget_in_hash_order(docs, plan):
    sort_keys = dict(
        docs.select(
            "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 1)
        ).collect()
    )
    sizes = totals(plan, "size")
    targets = reference_targets(sizes, WEIGHTS)
    assert (
        targets["tiny"] == 3 * sizes["tiny"]
        and targets["hot"] < sizes["hot"]
        and len(plan) == len(sort_keys)
    )
    for source, target in targets.items():
        epochs, remaining = divmod(int(target + 0.5), max(sizes[source], 1))
        for row in sorted(
            (row for row in plan if row.source == source),
            key=lambda row: sort_keys[row.doc_id],
        ):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == epochs * row.size + min(remaining, row.size)
            remaining -= min(remaining, row.size)


def test_mix_word_counts_match_plan(docs, weights, plan):
    mixed_df = mix_documents(
        docs.repartition(5).withColumn("epoch", F.lit("its own")), weights
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(mixed_df))
    original_texts = dict(docs.select("doc_id", "text").collect())
    copies_by_id = defaultdict(list)
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text) and has_clashing_columns(
            row
        )
        copies_by_id[row.doc_id].append(row)
    for row in plan:
        assert (
            sum(len(re.findall(WORD, copy.text)) for copy in copies_by_id[row.doc_id])
            == row.taken
        )
        assert [copy.epoch for copy in copies_by_id[row.doc_id]] == [
            "its own"
        ] * math.ceil(row.taken / max(row.size, 1))


def test_duplicate_rows_split_budget_and_unweighted_sources_get_zero(spark):
    docs_df = table(
        spark, [(1, "a b c d", "x")] * 5 + [(2, "e f g h i j k l m n", "y")], SCHEMA
    )
    weights_df = table(
        spark, [("x", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan = plan_mix(docs_df, weights_df, MixSettings(share=0.5)).collect()
    assert sorted((row.doc_id, row.taken) for row in plan) == [(1, 3)] * 5 + [(2, 0)]


def test_empty_corpus_produces_empty_mix(spark):
    docs_df = table(spark, [], SCHEMA)
    assert mix_documents(docs_df, cyclic_source_weights(docs_df)).collect() == []


def test_sample_corpus_mix_meets_targets(spark, sample_tables):
    plan = queries.source_mix(spark, sample_tables).collect()
    sizes = totals(plan, "size")
    targets = reference_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    )
    assert totals(plan, "taken") == pytest.approx(targets, abs=0.5)
    assert all(row.taken <= 3 * row.size for row in plan)
