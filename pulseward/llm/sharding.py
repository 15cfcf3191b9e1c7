"""Size-bounded sharding with extendible hashing, using only built-in DataFrame functions.

Documents are bucketed by hash prefix. Starting from a single bucket, any bucket over the byte limit is split on
the next bit and the others are left unchanged, so as the corpus grows only documents in oversized buckets move.
A directory indexed by leading bits maps each hash to its bucket.

Document size is the UTF-8 byte length of the text, or 0 for null. The hash covers both id and text, so duplicate
texts and null ids do not cause skew. Rows with the same id and text cannot be split by hash: if they exceed the
limit, they go into numbered overflow pages of their bucket. A document larger than the limit gets its own shard.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import unique_column_name, with_row_number, materialize
from pulseward.session import broadcast_if_small, filter_by_keys

MAX_SHARD_BYTES = 2**24
HASH_BITS = 60
# Number of split levels resolved in each pass over the hashes.
BITS_PER_PASS = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the ``shard`` name for each document. The texts are read only once."""
    sizes = _document_sizes(docs)
    sharded_df = _with_shard(
        sizes,
        F.col("hash"),
        F.col("n_bytes"),
        _build_buckets(sizes, max_bytes),
        max_bytes,
    )
    return sharded_df.drop("hash")


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write the documents to a new directory, with one Parquet file per ``shard=<name>`` partition.

    Shards are named ``b<bucket bits>``, plus ``-<page>`` for overflow pages. Any existing ``shard`` column is replaced.
    """
    sharded_df = _with_shard(
        docs,
        _document_hash(),
        _n_bytes(),
        _build_buckets(_document_sizes(docs), max_bytes),
        max_bytes,
    )
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)


def _document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _n_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _document_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id", _n_bytes().alias("n_bytes"), _document_hash().alias("hash")
        ),
        "shard-sizes",
    )


def _leading_bits(hash_value: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", hash_value, F.lit(HASH_BITS) - depth)


def _build_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets and return the non-empty leaf buckets as ``depth``, ``prefix`` and ``overflows``."""
    if max_bytes < 1:
        raise ValueError("a shard must have room for at least one byte")
    agg_exprs = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    too_large = F.col("n_bytes") > max_bytes
    must_split = too_large & (F.col("low") < F.col("high"))
    rows = sizes.select(
        "n_bytes", F.col("hash").alias("low"), F.col("hash").alias("high")
    )
    leaf_dfs = []
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min_depth + BITS_PER_PASS
        rows = rows.withColumn("prefix", _leading_bits(F.col("low"), max_depth))
        prefix_stats = rows.groupBy("prefix").agg(*agg_exprs)
        levels = prefix_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        by_bucket = levels.groupBy(
            "depth", _leading_bits(F.col("low"), F.col("depth")).alias("prefix")
        )
        tree = materialize(by_bucket.agg(*agg_exprs), "shard-tree")
        split_buckets = tree.filter(must_split)
        parents = split_buckets.select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent")
        )
        children = (
            tree.withColumn("parent", F.shiftright("prefix", 1))
            .join(parents, ["depth", "parent"])
            .drop("parent")
        )
        reachable_buckets = children.unionByName(tree.filter(F.col("depth") == 0))
        leaf_dfs.append(
            reachable_buckets.filter(~must_split).select(
                "depth", "prefix", too_large.alias("overflows")
            )
        )
        pending_prefixes = split_buckets.filter(F.col("depth") == max_depth).select(
            "prefix"
        )
        if pending_prefixes.isEmpty():
            break
        rows = filter_by_keys(rows, pending_prefixes)
    return materialize(reduce(DataFrame.unionByName, leaf_dfs), "shard-buckets")


def _build_directory(buckets: DataFrame, slot_bits: int) -> DataFrame:
    """Index buckets by ``slot``, the leading hash bits. Shallow buckets span several slots; deeper ones share one."""
    suffix_bits = F.lit(HASH_BITS) - F.col("depth")
    min_hash = F.call_function("shiftleft", F.col("prefix"), suffix_bits)
    max_hash = F.call_function("shiftleft", F.col("prefix") + 1, suffix_bits) - 1
    return buckets.withColumn(
        "slot",
        F.explode(
            F.sequence(
                _leading_bits(min_hash, slot_bits), _leading_bits(max_hash, slot_bits)
            )
        ),
    )


def _with_shard(
    rows: DataFrame,
    hash_value: Column,
    n_bytes: Column,
    buckets: DataFrame,
    max_bytes: int,
) -> DataFrame:
    n_buckets, n_overflowing = buckets.agg(
        F.count("*"), F.count_if("overflows")
    ).first()
    slot_bits = n_buckets.bit_length()
    bucket_alias = unique_column_name(rows, "bucket")
    bucket = F.col(bucket_alias)
    directory = broadcast_if_small(
        _build_directory(buckets, slot_bits).select(F.struct("*").alias(bucket_alias))
    )
    in_slot = _leading_bits(hash_value, slot_bits) == bucket["slot"]
    in_bucket = _leading_bits(hash_value, bucket["depth"]) == bucket["prefix"]
    shard_name = F.concat(
        F.lit("b"), F.lpad(F.bin(bucket["prefix"]), bucket["depth"], "0")
    )
    sharded_df = rows.join(directory, in_slot & in_bucket).withColumn(
        "shard", shard_name
    )
    if not n_overflowing:
        return sharded_df.drop(bucket_alias)
    overflow_df = _assign_overflow_pages(
        sharded_df.filter(bucket["overflows"]).drop(bucket_alias), n_bytes, max_bytes
    )
    return (
        sharded_df.filter(~bucket["overflows"])
        .drop(bucket_alias)
        .unionByName(overflow_df)
    )


def _assign_overflow_pages(
    rows: DataFrame, n_bytes: Column, max_bytes: int
) -> DataFrame:
    """Split each shard into pages that fit the byte limit. Assumes all rows in a shard are the same size."""
    rows_per_page = F.greatest(F.floor(max_bytes / n_bytes), F.lit(1))
    numbered_df = with_row_number(
        rows.select(
            "shard", rows_per_page.alias("per_page"), F.struct("*").alias("row")
        ),
        ["shard"],
    )
    page_name = F.concat_ws("-", "shard", F.floor(F.col("row_no") / F.col("per_page")))
    return numbered_df.select(
        F.col("row").withField("shard", page_name).alias("row")
    ).select("row.*")
