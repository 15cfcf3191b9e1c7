"""Tests for sharding by extendible hashing against a recursive pure Python reference."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulseward.llm import queries, sharding
from pulseward.llm.sharding import HASH_BITS, assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    has_clashing_columns,
    make_edge_case_documents,
    table,
)


def reference_shards(rows, max_bytes, prefix=""):
    if sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
    splits = [
        (
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    ]
    return reference_shards(*splits[0]) | reference_shards(*splits[1])


@pytest.mark.parametrize("bits_per_pass", [5, 12])
def test_only_oversized_buckets_split(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    rng = random.Random(2)
    docs_df = make_documents(
        spark, ["é" * rng.choice([1, 10, 300]) for _ in range(400)] + ["a copy"] * 200
    )
    hash_bits_col = F.lpad(
        F.bin(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)),
        HASH_BITS,
        "0",
    )
    sharded_df = assign_shards(docs_df, 1000)
    expected = reference_shards(
        docs_df.select("doc_id", hash_bits_col, F.octet_length("text")).collect(), 1000
    )
    assert sorted((row.doc_id, row.shard) for row in sharded_df.collect()) == sorted(
        expected.items()
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", get_executed_plan(sharded_df)
    )


def test_duplicate_rows_fill_overflow_shards(spark):
    docs_df = table(
        spark,
        [(1, "x" * 30)] * 100 + [(None, "y" * 40)] * 9 + [(2, "z")],
        "doc_id long, text string",
    )
    bytes_by_shard = Counter()
    for row in assign_shards(docs_df.repartition(3), 100).collect():
        bytes_by_shard[row.shard] += row.n_bytes
    assert Counter(bytes_by_shard.values()) == {90: 33, 30: 1, 80: 4, 40: 1, 1: 1}


def test_writes_each_edge_case_row_exactly_once(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    output_dir = tmp_path / "shards"
    write_shards(docs_df.withColumn("shard", F.lit(0)), str(output_dir), 20)
    rows = spark.read.parquet(str(output_dir)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        docs_df.select("doc_id", "text").collect()
    )
    for shard in {row.shard for row in rows}:
        sizes = [len((row.text or "").encode()) for row in rows if row.shard == shard]
        assert sum(sizes) <= 20 or len(sizes) == 1
        assert len(list((output_dir / f"shard={shard}").glob("*.parquet"))) == 1
    assert all(map(has_clashing_columns, rows))


def test_empty_corpus_produces_no_shards(spark):
    assert assign_shards(make_documents(spark, [])).collect() == []


def test_corpus_within_size_limit_produces_single_shard(spark, sample_tables):
    counts = (
        queries.document_shards(spark, sample_tables).groupBy("shard").count().collect()
    )
    assert counts == [
        ("b", queries.read_table(spark, sample_tables, "documents").count())
    ]
