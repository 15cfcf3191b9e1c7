"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import duckdb
import numpy as np
import pytest

from pulseward.llm import exact_search, queries, queries_sql
from pulseward.llm.exact_search import top_inner_products
from pulseward.llm.hamming_search import SubstringTables, build_index
from pulseward.llm.vectors import TopK, BlockSizes, Vectors, compute_recall
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
SMALL_GRID = BlockSizes(shard_components=6000, block_components=700)
EDGE_CASE_ROWS = [
    (0, [1.0, 2.0]),
    (1, None),
    (2, [None, 1.0]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (5, [0.0, 0.0]),
    (6, [3.0]),
    (7, [1.0, 1.0]),
    (7, [1.0, 1.0]),
    (8, []),
    (9, [-1.0, 0.0]),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, matrix):
    return with_conflicting_columns(
        table(spark, enumerate(matrix.astype(float).tolist()), SCHEMA)
    )


def brute_force_knn(matrix, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def make_integer_matrix(kind):
    rng = np.random.default_rng(3)
    if kind == "clusters":
        return np.repeat(rng.integers(-200, 200, (30, 16)), 40, axis=0) + rng.integers(
            -4, 5, (1200, 16)
        )
    if kind == "lengths":
        return np.round(rng.normal(size=(1200, 16)) * rng.lognormal(2, 1.2, (1200, 1)))
    matrix = rng.integers(-1, 2, (1200, 16))
    matrix[::3] = matrix[0]
    return matrix


def sort_by_norm_desc(matrix):
    norms = np.linalg.norm(matrix, axis=1)
    order = np.argsort(-norms)
    return Vectors(order, matrix[order].astype(float), norms[order])


@pytest.mark.parametrize("kind", ["clusters", "lengths", "ties"])
def test_exact_search_matches_brute_force(spark, kind):
    matrix = make_integer_matrix(kind)
    df = make_vectors_df(spark, matrix)
    actual = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 7, SMALL_GRID
    ).collect()
    assert sorted(actual) == brute_force_knn(matrix, range(0, len(matrix), 10), 7)


def test_coordinate_pruning_reduces_candidates_without_losing_recall(monkeypatch):
    rng = np.random.default_rng(4)
    matrix = (
        np.tile(rng.normal(size=(100, 8)), (60, 1)) + rng.normal(size=(6000, 8)) / 50
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    monkeypatch.setattr(exact_search, "_prune_by_length", None)
    pair_counts, verify = [], TopK.verify
    monkeypatch.setattr(
        TopK,
        "verify",
        lambda self, *pairs: (pair_counts.append(len(pairs[0])), verify(self, *pairs)),
    )
    query_vectors = sort_by_norm_desc(matrix[:50])
    top_k = exact_search._search_shard(
        query_vectors, np.full(50, 0.98), sort_by_norm_desc(matrix), 5
    )
    assert top_k.ids.ravel().tolist() == [
        vec_id for _, _, vec_id, _ in brute_force_knn(matrix, query_vectors.ids, 5)
    ]
    assert sum(pair_counts) < 0.03 * 50 * len(matrix)


def test_queries_are_not_routed_to_low_norm_shards(spark, monkeypatch):
    max_shard_ids = []
    search_grid = exact_search.search_grid

    def search_grid_spy(routed, n_blocks, shards, *args):
        max_shard_ids.extend(
            side.agg({"shard": "max"}).first()[0] for side in (routed, shards)
        )
        return search_grid(routed, n_blocks, shards, *args)

    monkeypatch.setattr(exact_search, "search_grid", search_grid_spy)
    df = make_vectors_df(spark, make_integer_matrix("lengths") + 0.5)
    top_inner_products(df.filter("vec_id % 10 = 0"), df, 3, SMALL_GRID)
    assert max_shard_ids == [0, 3]


def test_exact_search_handles_edge_cases(spark):
    df = table(spark, EDGE_CASE_ROWS, SCHEMA)
    actual = sorted(top_inner_products(df, df, 20).collect())
    assert [row[2:] for row in actual if row.query_id == 0] == [
        (6, 3),
        (7, 3),
        (5, 0),
        (8, 0),
        (9, -1),
    ]
    assert [row[2:] for row in actual if row.query_id == 5] == [
        (0, 0),
        (6, 0),
        (7, 0),
        (8, 0),
        (9, 0),
    ]
    assert len(actual) == 6 * 5


def test_approximate_search_handles_edge_cases(spark):
    df = table(spark, EDGE_CASE_ROWS, SCHEMA)
    actual = sorted(build_index(df).search(df, 20).collect())
    assert [row[2:] for row in actual if row.query_id == 0] == [(6, 3), (7, 3), (9, -1)]
    assert len(actual) == 4 * 3


def test_empty_input_returns_no_results(spark):
    empty_df = table(spark, [], SCHEMA)
    vectors_df = table(spark, EDGE_CASE_ROWS, SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )
    assert build_index(empty_df).search(vectors_df, 3).collect() == []


@pytest.mark.parametrize("radius", [0, 9, 40, 64])
def test_probing_retrieves_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(5)
    bits = rng.random((3000, 128)) < rng.random((3000, 1)) ** 3
    codes = np.packbits(bits, axis=1).view(np.uint64)
    tables = SubstringTables(codes)
    query_codes = codes[:40]
    probes = [
        tables.probe(step, tables.keys(query_codes), query_codes, np.full(40, radius))
        for step in range(radius + 1)
    ]
    expected_pairs = np.argwhere((bits[:40, None] != bits).sum(axis=2) <= radius)
    assert {pair for probe in probes for pair in zip(*probe)} == set(
        map(tuple, expected_pairs)
    )


@pytest.mark.parametrize("kind", ["clusters", "lengths", "ties"])
def test_approximate_search_reaches_90_percent_recall_with_exact_scores(spark, kind):
    matrix = make_integer_matrix(kind)
    df = make_vectors_df(spark, matrix)
    actual = (
        build_index(df, grid=SMALL_GRID)
        .search(df.filter("vec_id % 10 = 0"), 10)
        .collect()
    )
    expected = brute_force_knn(
        matrix,
        [vec_id for vec_id in range(0, len(matrix), 10) if matrix[vec_id].any()],
        10,
    )
    assert len(actual) == len(expected)
    assert all(row.score == matrix[row.query_id] @ matrix[row.vec_id] for row in actual)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_exact_neighbours_match_reference_sql_on_sample_data(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(queries_sql.QUANTISED_NEIGHBOURS).fetchall()
    assert sorted(queries.exact_neighbours(spark, sample_tables).collect()) == sorted(
        expected
    )


def test_recall_on_sample_data(spark, sample_tables):
    embeddings_df = queries.read_table(spark, sample_tables, "embeddings")
    exact_df = top_inner_products(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20
    )
    assert (
        compute_recall(queries.approximate_neighbours(spark, sample_tables), exact_df)
        >= 0.9
    )
