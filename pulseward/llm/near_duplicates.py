"""Near-duplicate document clustering with Order MinHash and banded alignment.

Each text is represented as a sequence of five-word shingles. Two texts match if their edit similarity, 1 minus the
edit distance of those sequences divided by the longer length, is at least 0.8. A duplicate class is a connected
component of the match graph.

1. Exact duplicates collapse into one node with one sketch. Each sketch value is an LSH bucket.
2. Every bucket member is aligned with the bucket's smallest node. This resolves near-duplicate groups of any size
   in linear time.
3. Buckets whose other members still span several components may contain missed matches, and none is skipped. Their
   texts go through an exact similarity join with prefix filtering: matching texts share one of their rarest shingles.
   Pairs are pruned if they are already connected, overlap too little, or fail a bitmap filter on their shingles.

With the default sketch, two texts that share 80 percent of their shingles in order have no common bucket 2 times in
10,000, and at a Jaccard similarity of 0.8 less than once in 10 million. Null is treated as an empty text. A text with
no words matches only its exact duplicates, and one with fewer than five words only texts with the same words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.bitmaps import bit_mask
from pulseward.llm.components import connected_components, with_component
from pulseward.llm.frames import prepare_skew_join, join_lookup, materialize
from pulseward.llm.shingles import (
    WORD_TYPE,
    OrderMinHash,
    hashed_words,
    labelled,
    hash_shingles,
    within_edits,
)
from pulseward.llm.texts import (
    batch_udf,
    nondeterministic_udf,
    text_digest,
    sanitized_text,
)
from pulseward.session import broadcast_if_small

PARITY_WORDS = 8


@dataclass(frozen=True)
class DuplicateSettings:
    """Matching settings. Each of the ``n_hashes`` sketch values combines the ``n_minima`` lowest-hashing shingles."""

    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 24
    n_minima: int = 3


def duplicate_classes(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its class (null if all ids are null)."""
    rows, text_classes = _assign_classes(docs, settings)
    joined = rows.join(broadcast_if_small(text_classes), "digest", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per class, keeping a row with the smallest id and all its columns."""
    _, text_classes = _assign_classes(docs, settings)
    rows, entry = join_lookup(docs, text_classes, digest=text_digest())
    retained = rows.filter(
        entry.isNull()
        | (entry["is_kept"] & F.col("doc_id").eqNullSafe(entry["class_id"]))
    )
    if text_classes.filter(F.col("n_first") > 1).isEmpty():
        return retained.drop(entry)
    is_repeated = F.zeroifnull(entry["n_first"]) > 1
    deduplicated = retained.filter(is_repeated).dropDuplicates(rows.columns[-1:])
    return retained.filter(~is_repeated).unionByName(deduplicated).drop(entry)


def _assign_classes(
    docs: DataFrame, settings: DuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``digest``, and a digest-to-class lookup for classes with multiple rows."""
    rows = _compute_sketches(docs, settings)
    texts = _distinct_texts(rows)
    exact_duplicates = texts.filter(F.col("n_rows") > 1).select("digest", "node")
    joined, canonical = join_lookup(rows, exact_duplicates, digest=F.col("digest"))
    bucket_edges = _bucket_edges(
        joined.filter(F.coalesce(canonical["node"], "node") == F.col("node"))
    )
    components = _cluster_candidates(
        bucket_edges, _candidate_words(docs, texts, bucket_edges), settings
    )
    return rows, _with_class(with_component(texts, components))


def _compute_sketches(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    """Return each row's id, the ``digest`` and ``sketch`` of its text, and a unique ``node`` id."""
    hasher = OrderMinHash(settings.n_hashes, settings.n_minima)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sequences = (
            hash_shingles(words, settings.shingle_words)
            for words in hashed_words(texts).to_pylist()
        )
        return pa.array(
            [hasher.sketch(shingles) for shingles in sequences], pa.list_(pa.int64())
        )

    sketch = batch_udf(docs.sparkSession, sketch_batch, "array<long>")(sanitized_text())
    columns = {
        "digest": text_digest(),
        "sketch": sketch,
        "node": F.monotonically_increasing_id(),
    }
    return materialize(docs.withColumns(columns).select("doc_id", *columns), "sketches")


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Aggregate by digest: the minimum ``node`` and ``doc_id``, ``n_rows``, and ``n_first`` (rows with that id)."""
    by_id = rows.groupBy("digest", "doc_id").agg(
        F.min("node").alias("node"), F.count("*").alias("n_rows")
    )
    min_ids = (F.min(name).alias(name) for name in ("node", "doc_id"))
    counts = F.sum("n_rows").alias("n_rows"), F.min_by(
        "n_rows", _id_nulls_last()
    ).alias("n_first")
    return materialize(by_id.groupBy("digest").agg(*min_ids, *counts), "distinct-texts")


def _with_class(texts: DataFrame) -> DataFrame:
    """Return texts in multi-row components. ``is_kept`` flags one text with the smallest id, the ``class_id``."""
    kept_digest = F.min(F.struct(_id_nulls_last(), "digest"))["digest"].alias("kept")
    classes = texts.groupBy("component").agg(
        kept_digest, F.min("doc_id").alias("class_id"), F.sum("n_rows").alias("size")
    )
    joined = texts.join(
        prepare_skew_join(classes.filter(F.col("size") > 1)), "component"
    )
    is_kept = (F.col("digest") == F.col("kept")).alias("is_kept")
    return materialize(
        joined.select("digest", "class_id", is_kept, "n_first"), "duplicate-texts"
    )


def _id_nulls_last() -> Column:
    return F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))


def _bucket_edges(sketches: DataFrame) -> DataFrame:
    """Pair the smallest node of each ``bucket``, its ``root``, with every other ``node`` in the bucket."""
    members = sketches.select("node", F.explode("sketch").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    shared_buckets = prepare_skew_join(buckets.filter(F.col("size") > 1).drop("size"))
    return materialize(
        members.join(shared_buckets, "bucket").filter(F.col("node") != F.col("root")),
        "followers",
    )


def _candidate_words(
    docs: DataFrame, texts: DataFrame, bucket_edges: DataFrame
) -> DataFrame:
    """Return the hashed ``words`` of each node that shares a bucket with another."""
    nodes = bucket_edges.select(
        F.explode(F.array("node", "root")).alias("node")
    ).distinct()
    candidates = materialize(
        texts.join(nodes, "node").select("digest", "node"), "compared-texts"
    )
    joined = docs.select(text_digest().alias("digest"), "text").join(
        broadcast_if_small(candidates), "digest"
    )
    words = batch_udf(docs.sparkSession, hashed_words, "binary")(sanitized_text())
    return materialize(
        joined.select("node", "text").distinct().select("node", words.alias("words")),
        "words",
    )


def _cluster_candidates(
    bucket_edges: DataFrame, words: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Compute the connected components of the match graph. Each pass aligns only texts not yet connected."""
    components = connected_components(
        materialize(_aligned(bucket_edges, words, settings), "links")
    )
    members = with_component(bucket_edges.drop("root"), components)
    unresolved = members.join(
        _cross_component_keys(members, "bucket"), "bucket", "left_semi"
    )
    prefixes = _prefix_shingles(
        words.join(unresolved.select("node", "component").distinct(), "node"), settings
    )
    for generate_pairs in (_anchor_pairs, _remaining_candidate_pairs):
        if prefixes.isEmpty():
            break
        edges = materialize(
            _aligned(
                generate_pairs(with_component(prefixes, components)), words, settings
            ),
            "links",
        )
        if not edges.isEmpty():
            components = connected_components(components.unionByName(edges))
    return components


def _cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component, with their row count as ``frequency``."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    keys = rows.groupBy(key).agg(F.count("*").alias("frequency"), is_mixed)
    return prepare_skew_join(keys.filter("is_mixed").drop("is_mixed"))


def _prefix_shingles(texts: DataFrame, settings: DuplicateSettings) -> DataFrame:
    """Return each text's prefix: shingles that could be the rarest it shares with a match in another component.

    ``reach`` is the maximum overlap in that case, and ``need`` is the minimum overlap the text requires. Each of its
    ``n_shared`` shingles that also occur in other components flips one bit of its ``parities`` bitmap.
    """

    def label_shingles(words: pa.Array) -> pa.Array:
        labels = [
            labelled(hash_shingles(doc, settings.shingle_words)).view(np.int64)
            for doc in words.to_pylist()
        ]
        return pa.array(labels, pa.list_(pa.int64()))

    size = _shingle_count("words", settings)
    min_overlap = (size - _allowed_edits(size, settings)).alias("need")
    all_labels = batch_udf(texts.sparkSession, label_shingles, "array<long>")("words")
    shingle_arrays = texts.select(
        "node", "component", min_overlap, all_labels.alias("all")
    )
    shingles = materialize(
        shingle_arrays.withColumn("shingle", F.explode("all")).drop("all"), "shingles"
    )
    shared_shingles = shingles.join(
        _cross_component_keys(shingles, "shingle"), "shingle"
    )
    node_window = Window.partitionBy("node")
    shingle = F.col("shingle")
    word_index = F.pmod(F.shiftright(shingle, 32), PARITY_WORDS)
    masks = (
        F.when(word_index == i, bit_mask(shingle)).otherwise(0)
        for i in range(PARITY_WORDS)
    )
    ranked = (
        shared_shingles.withColumn("n_shared", F.count("*").over(node_window))
        .filter(F.col("n_shared") >= F.col("need"))
        .withColumn(
            "parities", F.array(*(F.bit_xor(mask).over(node_window) for mask in masks))
        )
        .withColumn(
            "reach",
            F.row_number().over(node_window.orderBy(F.desc("frequency"), shingle)),
        )
    )
    return materialize(
        ranked.filter(F.col("reach") >= F.col("need")).drop("component", "frequency"),
        "prefixes",
    )


def _anchor_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each shingle's texts with the one with the most overlap slack. Tight clusters merge in linear time."""
    slack = (F.col("reach") - F.col("need")).alias("spare")
    anchor = F.max(F.struct(slack, *prefixes.drop("shingle").columns)).alias("best")
    return _feasible_pairs(
        prepare_skew_join(
            prefixes.groupBy("shingle").agg(anchor).select("shingle", "best.*")
        ),
        prefixes,
    )


def _remaining_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all remaining candidate pairs. At least one side of each is outside the shingle's largest component."""
    sizes = prefixes.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    return _feasible_pairs(
        prefixes.join(
            prepare_skew_join(largest), ["shingle", "component"], "left_anti"
        ),
        prefixes,
    )


def _feasible_pairs(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs that could match. Each differing parity bit implies a shingle in only one text."""
    n_unmatched = sum(
        F.expr(f"bit_count(a.parities[{n}] ^ b.parities[{n}])")
        for n in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        "a.reach",
        "b.reach",
        (F.col("a.n_shared") + F.col("b.n_shared") - n_unmatched) / 2,
    )
    can_match = max_overlap >= F.greatest("a.need", "b.need")
    pairs = probes.alias("a").join(prefixes.alias("b"), "shingle")
    return pairs.filter(
        (F.col("a.component") != F.col("b.component")) & can_match
    ).select(
        F.greatest("a.node", "b.node").alias("node"),
        F.least("a.node", "b.node").alias("root"),
    )


def _aligned(
    pairs: DataFrame, words: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the distinct (``node``, ``root``) pairs whose texts meet the edit similarity threshold."""

    def verify_pairs(left: pa.Array, right: pa.Array, limits: pa.Array) -> pa.Array:
        sides = (
            (hash_shingles(doc, settings.shingle_words) for doc in side.to_pylist())
            for side in (left, right)
        )
        return pa.array(map(within_edits, *sides, limits.to_pylist()), pa.bool_())

    joined = (
        pairs.select("node", "root")
        .distinct()
        .join(words, "node")
        .join(words.toDF("root", "root_words"), "root")
    )
    limit = _allowed_edits(
        F.greatest(
            *(_shingle_count(side, settings) for side in ("words", "root_words"))
        ),
        settings,
    )
    is_match = nondeterministic_udf(pairs.sparkSession, verify_pairs, "boolean")(
        "words", "root_words", limit
    )
    return (
        joined.select("node", "root", is_match.alias("is_link"))
        .filter("is_link")
        .drop("is_link")
    )


def _shingle_count(words: str, settings: DuplicateSettings) -> Column:
    n_words = (F.octet_length(words) / WORD_TYPE.itemsize).cast("int")
    return F.greatest(n_words - settings.shingle_words + 1, F.lit(1))


def _allowed_edits(size: Column, settings: DuplicateSettings) -> Column:
    return F.floor(size * F.lit(1 - settings.similarity).cast("decimal(7,6)")).cast(
        "int"
    )
