"""Tests for near-duplicate clustering against a brute-force, all-pairs edit distance reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseward.llm import components, near_duplicates, shingles
from pulseward.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    make_edge_case_documents,
    generate_words,
    table,
)


def edit_distance(left, right):
    right, indices = np.array(right), np.arange(len(right) + 1)
    row = indices
    for symbol in left:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(costs - indices) + indices
    return int(row[-1])


def reference_clusters(texts):
    sequences = [
        [hash(tuple(words[pos : pos + 5])) for pos in range(max(1, len(words) - 4))]
        for words in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(sequences), 2):
        if cluster_ids[i] != cluster_ids[j] and not set(left).isdisjoint(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                merged_ids = cluster_ids[i], cluster_ids[j]
                cluster_ids = [
                    min(merged_ids) if cluster_id in merged_ids else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold duplicate groups, a transitive chain, swapped halves, shared passages and short texts."""
    rng, corpus = random.Random(8), []
    for size in (40, 100, 100, 300, 700):
        original = generate_words(rng, size)
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, size // 14))
            for _ in range(12)
        ]
    corpus.append(generate_words(rng, 150))
    for _ in range(15):
        corpus.append(apply_random_edits(rng, corpus[-1], 5))
    passage = generate_words(rng, 80)
    corpus += [
        passage + generate_words(rng, rng.randint(10, 60)) for _ in range(40)
    ] + [passage[40:] + passage[:40]]
    corpus += [corpus[3]] * 30 + [
        ["one"],
        ["one"],
        ["one", "two"],
        ["la"] * 50,
        ["la"] * 55,
        ["la"] * 90,
    ]
    rng.shuffle(corpus)
    return corpus


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=30)] * 2, st.integers(1, 8))
def test_banded_alignment_is_exact_at_edit_limit(left, right, block_size):
    distance = edit_distance(left, right)
    sequences = (np.array(left), np.array(right))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shingles, "COLUMNS_AT_ONCE", block_size)
        patch.setattr(shingles, "NARROW_BAND", 1)
        assert shingles.within_edits(
            *sequences, distance
        ) and not shingles.within_edits(*sequences, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    sketch = shingles.OrderMinHash(400, 3).sketch
    sequence = np.arange(1000, dtype=np.uint64)
    assert (sketch(sequence) == sketch(sequence[::-1])).mean() == 0
    assert (sketch(sequence) == sketch(sequence[:800])).mean() == pytest.approx(
        0.8**3, abs=0.08
    )
    assert (sketch(sequence) == sketch(np.tile(sequence, 2))).mean() == pytest.approx(
        0.5**3, abs=0.06
    )


def test_clusters_match_brute_force(spark, texts):
    rows = duplicate_classes(make_documents(spark, map(" ".join, texts))).collect()
    assert sorted(rows) == list(enumerate(reference_clusters(texts)))


def test_finds_all_clusters_when_bucket_root_is_an_outlier(spark, texts):
    texts = [["unlike", "all", "others"], *texts]
    word_hashes = shingles.hashed_words(pa.array(map(" ".join, texts))).to_pylist()
    words_df = table(spark, enumerate(word_hashes), "node long, words binary")
    candidates_df = table(
        spark,
        [(0, node, 0) for node in range(1, len(texts))],
        "bucket long, node long, root long",
    )
    roots = dict(
        near_duplicates._cluster_candidates(
            candidates_df, words_df, DuplicateSettings()
        ).collect()
    )
    assert [roots.get(node, node) for node in range(len(texts))] == reference_clusters(
        texts
    )


@pytest.fixture
def n_pairs(monkeypatch):
    """Record the number of distinct candidate pairs aligned in each step."""
    counts = []
    original_aligned = near_duplicates._aligned

    def aligned_spy(pairs_df, *args):
        counts.append(pairs_df.select("node", "root").distinct().count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    return counts


def test_avoids_all_pairs_alignment_just_below_similarity_threshold(spark, n_pairs):
    rng = random.Random(13)
    original, texts = generate_words(rng, 404), []
    for doc_id in range(600):
        edit_positions = rng.sample(range(4, 400, 5), 15)
        texts.append(
            " ".join(
                f"own{doc_id}" if pos in edit_positions else word
                for pos, word in enumerate(original)
            )
        )
    rows = duplicate_classes(make_documents(spark, texts)).collect()
    assert all(row.class_id == row.doc_id for row in rows) and sum(n_pairs) < 15 * len(
        texts
    )


def test_alignment_count_is_linear_in_group_size(spark, n_pairs):
    rng = random.Random(9)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 100)
    texts = [apply_random_edits(rng, original, 3) for _ in range(1500)] + [
        passage + generate_words(rng, 50) for _ in range(1500)
    ]
    sizes = Counter(
        row.class_id
        for row in duplicate_classes(
            make_documents(spark, map(" ".join, texts))
        ).collect()
    )
    assert sizes[0] == 1500 and len(sizes) == 1501 and sum(n_pairs) < 8 * len(texts)


@pytest.mark.parametrize("links_at_once", [10, 1000])
def test_connected_components_of_shuffled_path_and_star_graphs(
    spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", links_at_once)
    path = random.Random(10).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (200, node) for node in range(100, 200)
    ]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 201), 100)
    components_df = components.connected_components(
        table(spark, edges, "node long, root long").repartition(8)
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_deduplicates_edge_case_documents_to_one_row_per_cluster(spark):
    docs_df = make_edge_case_documents(spark)
    column_updates = {
        "text": docs_df.text.substr(1, 299_990),
        "doc_id": docs_df.doc_id + 50,
    }
    near_duplicates_df = docs_df.filter("doc_id = 6 OR doc_id IS NULL").withColumns(
        column_updates
    )
    deduplicated_df = drop_near_duplicates(docs_df.unionByName(near_duplicates_df))
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [0, 2, 3, 4, 5, 6, 7, None, 99]
    )
    assert deduplicated_df.columns == docs_df.columns and all(
        map(has_clashing_columns, rows)
    )


def test_empty_corpus_produces_no_clusters(spark):
    assert duplicate_classes(make_documents(spark, [])).collect() == []
